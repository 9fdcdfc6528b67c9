"""Small corpora made up for the tests."""

import random

WORDS = "the of cache bus memory line core unit signal data node path gate clock read write is and to in".split()

# Column names that operators also use for their own results.
CLASHING = ("score", "kept", "digest", "fingerprint", "spans", "component_id", "bytes", "length", "line", "bucket")


def prose(seed, words):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(60)) for _ in range(words))


def documents(spark, texts, first_id=0):
    """``doc_id, text`` and a column under each clashing name."""
    rows = [(first_id + i, t, *("x" for _ in CLASHING)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING))


# NULL, empty, blank, one word, a very long word, a very long text, and repeats of some of them.
ODD_TEXTS = [None, "", " \n\t", "word", "x" * 20_000, prose(1, 12_000), None, "word", "Ünïcode 漢字 🙂\n", "Ünïcode 漢字 🙂\n"]
