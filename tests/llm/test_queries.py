"""What the corpus functions return for a folder of tables, against plain Python on the same rows."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from patentlens.llm import byte_bpe, queries
from tests.llm.corpus import ODD_TEXTS, prose
from tests.llm.test_fill_in_middle import by_hand as middle_by_hand
from tests.llm.test_periodic_runs import by_hand as runs_by_hand
from tests.llm.test_repeated_passages import kept_plainly
from tests.llm.test_secret_scan import by_hand as secrets_by_hand

WORD = re.compile(r"[^ \t-\r]+")


def sha(value):
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    made = list(ODD_TEXTS) + [prose(i, 60 + i) for i in range(40)]
    made += [made[12], made[13].replace(" ", " \n"), made[14] + " end", prose(99, 5) + " " + made[15][:300], "go " * 40]
    # Credentials made up for the test.
    made += [f"{prose(200, 9)} api_key = 'abc{r.randrange(10**6)}'", "AKIA" + "Z9" * 9, "0123456789abcdef" * 2, "a <M> b"]
    return dict(zip(r.sample(range(10**6), len(made)), made))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def result(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(i)
    assert result(queries.exact_duplicates(spark, folder)) == {
        i: (min(ids), len(ids), i == min(ids), sha(text)) for text, ids in groups.items() for i in ids
    }


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    prints = {i: simhash(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for i, a in prints.items():
            component[i] = min(component[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    assert result(queries.near_duplicates(spark, folder)) == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_byte_tokens(spark, folder, texts):
    ranks = byte_bpe.Encoder(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert result(queries.byte_tokens(spark, folder)) == {i: (len(x), sha(" ".join(map(str, x))), sha(texts[i] or "")) for i, x in ids.items()}


def test_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    expected, start = {}, 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert result(queries.token_files_roundtrip(spark, folder)) == expected


def test_repeated_passages(spark, folder, texts):
    order = sorted(texts)
    kept = dict(zip(order, kept_plainly([texts[i] for i in order])))
    got = result(queries.repeated_passages_removed(spark, folder))
    for i, text in texts.items():
        size = len((text or "").encode())
        n_bytes, n_removed, n_spans, digest = got[i]
        assert (n_bytes, n_removed, digest) == (size, size - len(kept[i]), sha(kept[i])) and (n_spans > 0) == (n_removed > 0)
    assert len(got) == len(texts)


def test_secrets_found(spark, folder, texts):
    expected = {}
    for i, text in texts.items():
        spans = secrets_by_hand(text or "")
        listed = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        expected[i] = (*(sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")), sha(listed), listed)
    assert result(queries.secrets_found(spark, folder)) == expected


def test_runs_collapsed(spark, folder, texts):
    got = result(queries.runs_collapsed(spark.read.parquet(f"{folder}/documents.parquet")))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        if len(words) > 1000:
            continue
        runs = runs_by_hand(words)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert got[i] == (
            len(runs), start, length, period, 1000 * length // period if runs else None,
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(w for n, w in enumerate(words) if n not in dropped)),
        )


def test_filled_in_middle(spark, folder, texts):
    expected = {}
    for i, text in texts.items():
        *lengths, output = middle_by_hand(i, text or "")
        expected[i] = (*lengths, sha(output), sha(text or ""))
    assert result(queries.filled_in_middle(spark, folder)) == expected


def test_archived_pages(spark, scratch):
    pages = {5: "<p>a</p>", 9: "<p>a</p>", 2: "é", 7: None, 8: "", 1: "x" * 70_000}
    spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in pages.items()], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    expected = {}
    for i, html in pages.items():
        data, same = (html or "").encode(), max(j for j, other in pages.items() if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i] = (len(data), digest, "response", None) if same == i else (len(data), digest, "revisit", same)
    assert result(queries.archived_pages(spark, scratch)) == expected


def test_toxicity_of_held_out_documents(spark, scratch):
    # "scoundrel" stands in for an insult, made up for the test.
    rows = [(i, prose(i, 40) + (" you scoundrel" if i % 4 == 1 else " you know"), int(i % 4 == 1)) for i in range(600)]
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, toxic if zlib.crc32(str(i).encode()) % 4 != 2 else 1 - toxic) for i, _, toxic in rows]  # held-out labels are wrong
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = result(queries.toxicity_scores(spark, scratch))
    assert {i: held for i, (held, *_) in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(600)}
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in got.values())
    right = [got[i][2] == toxic for i, _, toxic in rows if got[i][0]]
    assert len(right) > 100 and sum(right) / len(right) > 0.95
