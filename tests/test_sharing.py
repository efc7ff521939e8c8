"""Sales shared without personal data."""

import hashlib
import hmac

import pytest
from oracle import duckdb_rows, normalized, tables_dir

from realty_lake.jobs import lake
from realty_lake.plans.sharing import tokenizer

# Made up for the test.
KEY = b"a made-up key"


def token(key, kind, text):
    digest = hmac.new(key, f"{kind}:{text}".encode(), hashlib.sha256).hexdigest()
    return None if text is None else digest.translate(str.maketrans("0123456789abcdef", "abcdefghijklmnop"))


def test_every_sale_with_tokens(spark):
    folder = tables_dir("odd")
    _, rows = duckdb_rows(folder, lake.SHAREABLE_SALES_SQL)
    expected = [(d, s, *[token(KEY, "person", p) for p in people], token(KEY, "property", h), *deal) for d, s, *people, h, v, r, a in rows for deal in [(v, r, a)]]
    shared = lake.shareable_sales(spark, folder, KEY)
    assert shared.columns == ["date", "property_state", "seller_token", "buyer_token", "agent_token", "property_token", "value", "rate", "share"]
    assert normalized([tuple(r) for r in shared.collect()]) == normalized(expected)


@pytest.mark.parametrize("key", [KEY, b"k" * 64, b"long" * 40])
def test_tokens_are_keyed_hashes_and_plans_hide_the_key(spark, key):
    rows = spark.createDataFrame([("12345678901",), ("é",), (None,)], "id string")
    tokens = rows.select(tokenizer(spark, key)(rows.id, "person").alias("t"))
    assert [r.t for r in tokens.collect()] == [token(key, "person", x) for x in ("12345678901", "é", None)]
    plan = tokens._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in key[:64])
    assert key.decode() not in plan and key.hex() not in plan.lower() and inner.hex()[:20] not in plan.lower()


def test_an_empty_key_is_refused(spark):
    with pytest.raises(ValueError):
        tokenizer(spark, b"")
