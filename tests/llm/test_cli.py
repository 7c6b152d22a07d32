from stammwerk.llm import cli
from stammwerk.llm.queries import read_table
from stammwerk.llm.token_store import TokenStore
from stammwerk.sinks.publication import open_release


def test_job_publishes_result(spark, corpus_dir, target):
    cli.main(["chat_examples", "--data", corpus_dir, "--out", target])
    replies = read_table(spark, corpus_dir, "conversations").filter(
        "role = 'assistant' AND text <> ''"
    )
    assert (
        open_release(spark, target)
        .read("chat_examples")
        .filter("loss_end > loss_start")
        .count()
        == replies.count()
    )


def test_writes_token_store_under_output_directory(spark, corpus_dir, target, capsys):
    cli.main(["stored_tokens", "--data", corpus_dir, "--out", target])
    assert (
        f"Wrote {TokenStore.open(spark, f'{target}/store').documents().count()} rows"
        in capsys.readouterr().out
    )
