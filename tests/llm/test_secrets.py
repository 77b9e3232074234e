"""Random-looking strings without digits."""

from __future__ import annotations

from flowsight.llm import secrets


def test_keys_of_letters_are_found_and_words_are_not(spark):
    # the keys are made up for the test
    keys = ["qZtVbKxWmRpLsHdYcGnF", "hQwTzLkPvXsBnRjMyDcG", "xkqvbzjwmpfhtdgyrlcn", "Rk/TwQbzXnLp+VhsMyJd"]
    words = ["keitstlichschenverpf", "SingleFactoryProxyBuilder", "well-known-state-of-the-art", "-" * 40, "Incomprehensibilities"]
    rows = spark.createDataFrame([(t,) for t in keys + words], "text string")
    found = {r.text: [(s.start, s.kind, s.end) for s in r.secrets] for r in secrets.find_secrets(rows).collect()}
    assert found == {k: [(0, secrets.KINDS.index("entropy"), len(k))] for k in keys} | {w: [] for w in words}


def test_a_string_of_a_megabyte_is_scanned_whole(spark):
    # a made-up key at the end of a long run of one letter
    rows = spark.createDataFrame([("g" * 1_000_000 + "Zx9Q4mT7Lp2Vb8Nc5Rk1Wd",)], "text string")
    assert [tuple(s) for s in secrets.find_secrets(rows).first().secrets] == [(0, secrets.KINDS.index("entropy"), 1_000_022)]
