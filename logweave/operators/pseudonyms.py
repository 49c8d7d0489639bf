"""Log lines that can be shared: visitors get pseudonyms, all else stays as it was.

A pseudonym is a keyed hash (HMAC-SHA-256) of the field's text.  Whoever lacks
the secret can't test a guess, and the same secret gives the same pseudonyms in
every run.  The secret travels only inside the serialized function, so it is in
no plan, log or output.
"""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMED_FIELDS = ["host", "client_identd", "user_id"]
_LETTERS = 32  # 128 bits: no two of a trillion texts are likely to share a pseudonym


def pseudonym(field: str, secret: bytes) -> Column:
    """The pseudonym of column ``field``; ``-`` (unknown) and null stay.

    Texts of different fields have unrelated pseudonyms.  Each distinct text of
    a batch is hashed once.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    def name(text: str | None) -> str | None:
        if text is None or text == "-":
            return text
        return f"{field[0]}{hmac.new(secret, f'{field}:{text}'.encode(), hashlib.sha256).hexdigest()[:_LETTERS]}"

    def run(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        return pa.array(list(map(name, coded.dictionary.to_pylist())), pa.string()).take(coded.indices)

    return F.arrow_udf(run, "string")(F.col(field))


def pseudonymize(tagged: DataFrame, secret: bytes, key: str = "line_id") -> DataFrame:
    """``key`` and ``line``: every valid line with pseudonyms for host, identd and user.

    From the space before the stamp on, a line is unchanged.  Rejected lines
    are left out, as nobody can tell where they name a visitor.
    """
    before = sum((F.length(field) + 1 for field in NAMED_FIELDS), F.lit(0))
    rest = F.col("raw_line").substr(before, F.length("raw_line"))
    named = tagged.where("is_valid").select(key, rest.alias("rest"), *(pseudonym(field, secret).alias(field) for field in NAMED_FIELDS))
    return named.select(key, F.concat(F.concat_ws(" ", *NAMED_FIELDS), "rest").alias("line"))
