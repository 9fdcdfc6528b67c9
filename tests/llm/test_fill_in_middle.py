import hashlib
import random
import re

from patentlens.llm import fill_in_middle as fm
from tests.llm.corpus import ODD_TEXTS, documents, prose

TOKEN = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def by_hand(doc_id, text):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    drawn = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or drawn[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted(d % (len(tokens) + 1) for d in drawn[:2])
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if drawn[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_against_listed_tokens(spark):
    r = random.Random(5)
    pieces = [" ", "\n", "\t\t", "a", "bc", "é", "漢字", "<", "<S", "S>", ">", "x" * 300, prose(3, 90)]
    texts = ODD_TEXTS * 3 + ["a <M> b", "<P>"] * 5 + ["".join(r.choices(pieces, k=r.randrange(30))) for _ in range(1500)]
    made = fm.transform(documents(spark, texts)).withColumn("again", fm.restored())
    rows = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "again").collect()
    assert len(rows) == len(texts) and {row.form for row in rows} == {"plain", "spm", "psm"}
    for doc_id, *values, again in rows:
        text = texts[doc_id] or ""
        assert tuple(values) == by_hand(doc_id, text) and again == text
    assert fm.transform(documents(spark, [])).count() == 0


def test_every_cut_of_a_text():
    for text in (prose(1, 400), " " * 5000, "x" * 5000, "ab " * 3000, prose(2, 40).replace(" ", " \n\n") + " "):
        made, place = fm.Tokens(text.encode()), 0
        tokens = TOKEN.findall(text)
        assert made.count == len(tokens) and made.end(0) == 0
        for number, token in enumerate(tokens, 1):
            place += len(token)
            assert made.end(number) == place


def test_common_passages_have_common_chunks():
    passage = prose(7, 3000).encode()

    def chunks(text):
        ends = list(fm.chunk_ends(text))
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    one, other = chunks(b"Some words first. " + passage), chunks(passage)
    assert len(one & other) > 0.9 * len(other)
    assert all(len(c) <= fm.LONGEST for c in one)


def test_a_long_text_is_cut_alike_in_any_portions(monkeypatch):
    text = prose(8, 20_000).encode()
    whole = list(fm.chunk_ends(text))
    monkeypatch.setattr(fm, "HASHED", 1000)
    assert list(fm.chunk_ends(text)) == whole
