"""A copy of the analytic sales without personal data.

People and properties appear as tokens: keyed hashes (HMAC-SHA-256) of their numbers.  Equal
numbers give equal tokens, so both can be followed across sales and roles, but without the key
a token can neither be computed from a number nor tested against one.  Tokens are written in
letters, so none looks like a number.

The key reaches the tasks as data.  As a literal it would stand in query plans, which Spark
writes to its event log.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.functions import parse_rate, parse_value, person_id
from realty_lake.schemas import ROLES

_BLOCK = 64


def tokenizer(spark: SparkSession, key: bytes):
    """A function giving the token column of a text column; ``kind`` keeps equal texts of different kinds apart."""
    if not key:
        raise ValueError("the key is empty")
    padded = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = [bytearray(b ^ mask for b in padded) for mask in (0x36, 0x5C)]
    secret = spark.createDataFrame([(pads,)], "pads array<binary>").scalar()

    def token(text: Column, kind: str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), text).cast("binary")
        inner = F.unhex(F.sha2(F.concat(secret[0], message), 256))
        return F.translate(F.sha2(F.concat(secret[1], inner), 256), "0123456789abcdef", "abcdefghijklmnop")

    return token


def shareable_sales(analytic: DataFrame, states: Column, key: bytes) -> DataFrame:
    """Every analytic row's date, state, price and rates, with tokens for its people and its property.

    ``states`` is the array of state codes; any other text found for a state may be an address and
    becomes NULL.
    """
    token = tokenizer(analytic.sparkSession, key)
    state = F.col("property_state")
    return analytic.select(
        "date",
        F.when(F.array_contains(states, state), state).alias("property_state"),
        *[token(person_id(f"{role}_cpf"), "person").alias(f"{role}_token") for role in ROLES],
        token(F.col("property_id"), "property").alias("property_token"),
        parse_value("property_value").alias("value"),
        parse_rate("total_comission_percentage").alias("rate"),
        parse_rate("agent_comission_share").alias("share"),
    )


def publish_shareable_sales(analytic: DataFrame, states: Column, key: bytes, root: str) -> DataFrame:
    """Write the shareable sales to ``root``, replacing an earlier copy; return them read back."""
    # Tokens have 4 bits a letter, which the default codec can't use.
    shareable_sales(analytic, states, key).write.mode("overwrite").option("compression", "zstd").parquet(root)
    return analytic.sparkSession.read.parquet(root)
