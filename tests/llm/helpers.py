"""Small made-up corpora that the tests of the text operators share."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

PROSE = (
    "The river rose after three days of rain and the old bridge was closed to carts. "
    "People from both banks met at the ferry, where the miller sold bread and news. "
)

# NULLs in any column, empty and blank texts, repeated rows and ids, ties and a very long text.
# The extra columns carry names that operators could use inside.
ODD_ROWS = [
    (1, PROSE, "en", "a", "x"),
    (1, PROSE, "en", "a", "x"),
    (2, PROSE + "Again.", None, None, None),
    (3, "", "en", "a", "x"),
    (4, None, "de", "b", "y"),
    (None, " \n\t ", None, None, None),
    (None, PROSE, "en", None, "z"),
    (6, "naïve  café — ½ 漢字 🙂\r\n'll end ", "fr", "b", ""),
    (7, PROSE * 3000, "en", "c", "x"),
    (8, "one two three", "en", "c", "x"),
    (8, "one two four", "en", "c", "x"),
]
COLUMNS = "doc_id long, text string, lang string, source string, {extra} string"


def odd_documents(spark, extra: str = "row"):
    """The odd rows; ``extra`` names the last column."""
    return spark.createDataFrame(ODD_ROWS, COLUMNS.format(extra=extra)).repartition(3)


def documents(spark, texts, sources=None):
    rows = [(i, text, "en", sources[i] if sources else "s") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
