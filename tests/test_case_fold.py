"""The match key against the JVM's own one-character case mappings.

For every code point of the Basic Multilingual Plane (surrogates aside) the key of the
one-character string must equal the lower case of the upper case of that character,
as java.lang.Character computes them.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lexispark.functions.text import match_key

# Letters added to Unicode after the JVM's case tables (Java 17 knows Unicode 13), which
# Spark's lower case already maps: U+1C89, U+2C2F, U+A7C0, U+A7CB, U+A7CC, U+A7D0,
# U+A7D6, U+A7D8, U+A7DA and U+A7DC. They match their lower case here.
NEWER_THAN_JVM = {0x1C89, 0x2C2F, 0xA7C0, 0xA7CB, 0xA7CC, 0xA7D0, 0xA7D6, 0xA7D8, 0xA7DA, 0xA7DC}


def test_key_equals_per_character_fold(spark):
    chars = spark.range(0, 0x10000).where((F.col("id") < 0xD800) | (F.col("id") > 0xDFFF))
    java_fold = F.expr(
        "reflect('java.lang.Character', 'toString', cast(reflect('java.lang.Character', 'toLowerCase', "
        "cast(reflect('java.lang.Character', 'toUpperCase', cast(id AS INT)) AS INT)) AS INT))"
    )
    char = F.expr("reflect('java.lang.Character', 'toString', cast(id AS INT))")
    rows = (
        chars.select("id", char.alias("c"), java_fold.alias("fold"))
        .where(match_key("c") != F.col("fold"))
        .select("id")
        .collect()
    )
    mismatches = {r["id"] for r in rows}
    assert mismatches <= NEWER_THAN_JVM, sorted(hex(i) for i in mismatches - NEWER_THAN_JVM)[:20]
