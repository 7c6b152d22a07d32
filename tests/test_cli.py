import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from stammwerk.errors import SettingsError
from stammwerk.reports.bundle import REPORT_NAMES
from stammwerk.session import new_scratch_path
from stammwerk.settings import DEFAULTS, Settings


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'go_live = 2027-01-01\n[selection]\nextra_tables = ["Texte"]\n[inference]\nenabled = false\n'
    )
    settings = Settings.from_file(str(path))
    assert (
        settings.go_live,
        settings.selection.extra_tables,
        settings.inference.enabled,
    ) == (
        date(2027, 1, 1),
        ("Texte",),
        False,
    )
    assert settings.selection.seed_keywords == DEFAULTS.selection.seed_keywords


@pytest.mark.parametrize(
    "text", ["[selektion]", '[selection]\nmodus = "all"', '[selection]\nmode = "some"']
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SettingsError):
        Settings.from_file(str(tmp_path / "settings.toml"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "step")
