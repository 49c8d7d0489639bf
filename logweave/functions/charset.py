"""ISO-8859-15 (Latin-9) as Spark expressions.

Spark's ``decode``/``encode`` know ISO-8859-1 but not ISO-8859-15.  The two
differ in exactly eight byte positions, so decoding is Latin-1 followed by a
``translate`` of those eight characters, and encoding is the reverse.  Both are
one-character-per-byte maps: nothing is dropped or replaced, and a decoded
line has as many characters as its raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight code points where ISO-8859-15 differs from ISO-8859-1, in byte
# order 0xA4 0xA6 0xA8 0xB4 0xB8 0xBC 0xBD 0xBE: the Latin-1 reading and the
# Latin-9 reading of each byte.
LATIN1_AT_DIFF = "¤¦¨´¸¼½¾"
LATIN9_AT_DIFF = "€ŠšŽžŒœŸ"


def decode_latin9(raw: Column) -> Column:
    """BINARY in ISO-8859-15 to STRING."""
    return F.translate(F.decode(raw, "ISO-8859-1"), LATIN1_AT_DIFF, LATIN9_AT_DIFF)


def encode_latin9(text: Column) -> Column:
    """STRING to BINARY in ISO-8859-15 (the text must be representable)."""
    return F.encode(F.translate(text, LATIN9_AT_DIFF, LATIN1_AT_DIFF), "ISO-8859-1")
