"""Words of a text: as UTF-8 bytes inside Python tasks, or as a column expression."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: space and the characters 0x09 to 0x0D.
SPACE = b" \t\n\x0b\x0c\r"
SPACE_PATTERN = "[ \\t-\\r]+"

# Letters a-z, digits and everything beyond ASCII make up a term; capital
# letters become small ones and every other byte separates.
_TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
    for b in range(256)
)


def blank_words(text: bytes) -> list[bytes]:
    """White-space separated words with A-Z in lower case."""
    return text.lower().split()


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def column_words(text: Column) -> Column:
    """White-space separated words of a text column, an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """UTF-8 bytes of each text, empty for null, one text at a time."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``rows`` rows, which bound what a task holds at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
