"""Spreadsheet-friendly CSV dialect: UTF-8, a header row, ';' as the delimiter, and quotes escaped by doubling.

All values round-trip except empty strings, which are read back as null.
"""

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ";",
    # An explicit record separator stops the parser from normalizing line breaks inside values.
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # With the default, U+0000, a NUL character next to a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV files are not splittable. Capping the row count keeps reads parallel and each file within
# spreadsheet row limits.
ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    **DIALECT,
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}

# Validate the header against the declared schema and fail on malformed records.
READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": "false",
}
