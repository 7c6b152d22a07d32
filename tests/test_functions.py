import sys
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stammwerk.functions import flags, text
from tests.support import rows

TEXTS = st.lists(
    st.text(
        alphabet=[*text.WHITE_SPACE, *"aB9.🔧", chr(0x200B), chr(0xFEFF)], max_size=12
    ),
    min_size=1,
    max_size=40,
)


def test_whitespace_characters_match_python_isspace():
    assert text.WHITE_SPACE == "".join(
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    )


@settings(max_examples=10, deadline=None, database=None)
@given(values=TEXTS)
def test_text_functions_match_python_equivalents(frame, values):
    result = frame("t string", [(value,) for value in values]).select(
        text.strip("t"),
        text.is_blank("t"),
        text.collapse_whitespace("t"),
        F.sort_array(text.char_ngrams("t", 3)),
    )
    assert rows(result) == [
        (
            v.strip(),
            not v.strip(),
            " ".join(v.split()),
            sorted({v[i : i + 3] for i in range(len(v) - 2)}),
        )
        for v in values
    ]


def test_substrings_and_prefixes_are_matched_literally(frame):
    df = frame("t string", [("bak_x",), ("bakery",), ("a%b",), (None,)])
    predicates = text.starts_with_any(F.col("t"), ["bak_"]), text.contains_any(
        F.col("t"), ["%", "."]
    )
    assert rows(df.select(*predicates, text.is_blank("t"))) == [
        (True, False, False),
        (False, False, False),
        (False, True, False),
        (None, None, True),
    ]


def test_as_text_preserves_decimal_and_binary_values(frame):
    df = frame(
        "d decimal(19,4), b binary",
        [(Decimal(100), b"\xff"), (Decimal("0.50"), b"\xfe"), (Decimal(0), b"")],
    )
    result = df.select(*[text.as_text(F.col(f.name), f.dataType) for f in df.schema])
    assert rows(result) == [("100", "FF"), ("0.5", "FE"), ("0", "")]


def test_flags_accept_integers_and_booleans(frame):
    df = frame("i int, b boolean", [(-1, True), (2, True), (0, False), (None, None)])
    for column in df.columns:
        assert rows(
            df.select(
                flags.is_set(column), flags.is_cleared(column), flags.flag_label(column)
            )
        ) == [
            (True, False, "Ja"),
            (True, False, "Ja"),
            (False, True, "Nein"),
            (False, False, ""),
        ]
