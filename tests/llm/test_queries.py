"""The queries over a data folder: their columns and types, and their values against plain calculations."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from airshed.llm import queries

LONG, INT, TEXT, TRUE, REAL = "bigint", "int", "string", "boolean", "double"
COLUMNS = {
    "quality_scores": {"doc_id": LONG, "held_out": TRUE, "score": REAL, "predicted": INT},
    "toxicity_scores": {"doc_id": LONG, "held_out": TRUE, "score": REAL, "predicted": INT},
    "document_languages": {"doc_id": LONG, "held_out": TRUE, "lang_pred": TEXT, "score": REAL},
    "host_rules": {"doc_id": LONG, "n_words": LONG, "word_chars": LONG, "n_symbols": LONG, "n_dup_lines": LONG, "n_repeat_words": LONG,
                   "base_failed": TRUE, "kept": TRUE},
}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_per_document_with_the_stated_columns(spark, folder, texts, name):
    found = getattr(queries, name)(spark, folder)
    assert COLUMNS[name].items() <= dict(found.dtypes).items()
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    folds = {"quality_scores": (5, 0, 0.3), "toxicity_scores": (3, 1, 0.7), "document_languages": (4, 2, None)}
    if name in folds:
        n, held_out, least = folds[name]
        for r in rows:
            assert r.held_out == (crc(r.doc_id) % n == held_out) and 0 <= r.score <= 1
            assert least is None or r.predicted == (r.score >= least)


def test_secret_digests_equal_a_search_with_python_patterns(spark, folder, texts):
    patterns = (("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
                ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16))
    found = queries.secret_spans(spark, folder)
    assert [t for _, t in found.dtypes] == [LONG] * 4 + [TEXT] * 2
    for r in found.collect():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p, group, least) in enumerate(patterns)
                 for m in re.finditer(p, texts[r.doc_id]) if len(m[group]) >= least]
        text = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), r.doc_id
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(text.split(",")) - {""} <= set(r.spans.split(","))


def test_encoding_and_packing_digests_equal_those_of_the_tokenizer(spark, folder, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d: whole.encode(t, add_special_tokens=False).ids for d, t in texts.items()}
    encoded = queries.encoded_documents(spark, folder).collect()
    assert len(encoded) == len(texts)
    for r in encoded:
        own = ids[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(own), hashlib.sha256(",".join(map(str, own)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(whole.decode(own, skip_special_tokens=False).encode()).hexdigest()
    held = {d: 0 for d in texts}
    for r in queries.packed_documents(spark, folder).collect():
        own = np.array([*ids[r.doc_id], 1], "<u4")
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
        held[r.doc_id] += r.length
    assert held == {d: len(i) + 1 for d, i in ids.items()}


def test_vectors_classes_and_conversations(spark, folder, texts):
    best = queries.nearest_vectors(spark, folder)
    assert best.dtypes == [("query_id", LONG), ("rank", INT), ("vec_id", LONG), ("score", LONG)]
    assert best.where("query_id % 20 != 0 or query_id = vec_id or rank not between 1 and 20").count() == 0
    clusters = queries.vector_clusters(spark, folder)
    assert clusters.dtypes == [("vec_id", LONG), ("cluster", INT), ("distance", LONG), ("cluster_inertia", LONG), ("inertia", LONG), ("centroid_sha256", TEXT)]
    classes = queries.near_duplicate_classes(spark, folder)
    assert sorted(r.doc_id for r in classes.select("doc_id").collect()) == sorted(texts)
    chats = queries.maximal_conversations(spark, folder)
    assert chats.columns == ["conv_id", "n_turns", "text"]
    assert chats.count() == chats.select("conv_id").distinct().count() > 0
