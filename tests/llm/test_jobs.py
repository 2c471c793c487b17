"""Corpus jobs over whole given tables, every column compared with a plain version."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import data_root
from orderlake.llm import jobs as J
from orderlake.sources.tables import read_table
from tests.llm.test_hard_negatives import plain_negatives
from tests.llm.test_mixing import plain_targets
from tests.llm.test_near_copies import plain_fingerprint, plain_groups
from tests.llm.test_passages import plain_removal
from tests.llm.test_quality import plain_measures
from tests.llm.test_repeats import plain_cut
from tests.llm.test_resampling import plain_draw
from tests.llm.test_search import plain_top

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def texts(spark, root):
    return {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}


@SCALES
def test_unrepeated_passages(spark, scale):
    root = data_root(scale)
    digest = lambda kept: hashlib.sha256(kept.encode()).hexdigest()
    expected = [(i, n, cut, digest(kept)) for i, n, cut, kept in plain_removal(sorted(texts(spark, root).items()))]
    assert sorted(map(tuple, J.unrepeated_passages(spark, root).collect())) == expected


@SCALES
def test_benchmark_like_documents(spark, scale):
    root = data_root(scale)
    target = [r.text for r in read_table(spark, root, "benchmark").collect()]
    expected = [(i, *r) for i, _, *r in plain_draw(texts(spark, root), target)]
    assert sorted(map(tuple, J.benchmark_like_documents(spark, root).collect()), key=lambda r: r[0]) == expected


@SCALES
def test_hard_negatives(spark, scale):
    root = data_root(scale)
    rows = [(r.vec_id, r.embedding, r.label) for r in read_table(spark, root, "embeddings").collect()]
    rows = [(i, v, k if k is None or i % 7 else (k + 1) % 10) for i, v, k in rows]
    width = max(len(v) for _, v, _ in rows if v is not None)
    assert sorted(map(tuple, J.hard_negatives(spark, root).collect()), key=str) == plain_negatives(rows, width)


def documents(spark, root):
    return read_table(spark, root, "documents").select("doc_id", "text", "source").collect()


def in_share(doc_id, parts, part):
    """Whether a document belongs to one of the shares that ids are dealt over."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == part


def by_text(rows):
    return sorted(rows, key=str)


@SCALES
def test_near_copy_groups(spark, scale):
    root = data_root(scale)
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in documents(spark, root)]
    groups = plain_groups({fp for _, fp in prints}, 2)
    smallest = {}
    for i, fp in prints:
        if i is not None:
            smallest[id(groups[fp])] = min(i, smallest.get(id(groups[fp]), i))
    expected = [(i, f"{fp:016x}", smallest.get(id(groups[fp]))) for i, fp in prints]
    assert by_text(map(tuple, J.near_copy_groups(spark, root).collect())) == by_text(expected)


@SCALES
def test_source_mix(spark, scale):
    root = data_root(scale)
    size = lambda text: len((text or "").encode().split())
    sizes = defaultdict(int)
    for r in documents(spark, root):
        sizes[r.source] += size(r.text)
    sources = {r.doc_id: r.source for r in documents(spark, root)}
    targets, taken = plain_targets(dict(sizes)), defaultdict(int)
    mixed = J.source_mix(spark, root).collect()
    assert by_text((r.doc_id, r["size"]) for r in mixed) == by_text((r.doc_id, size(r.text)) for r in documents(spark, root))
    for r in mixed:
        assert 0 <= r.taken <= 2 * r["size"]
        if scale != "odd":  # ids are unique there
            source = sources[r.doc_id]
            taken[source] += r.taken
            assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
    assert all(total == pytest.approx(targets[source], abs=2, rel=0.01) for source, total in taken.items())


def test_page_texts(spark):
    root = data_root("odd")
    pages = read_table(spark, root, "pages").select("page_id", "url").collect()
    got = J.page_texts(spark, root).collect()
    assert by_text((r.page_id, r.url) for r in got) == by_text(map(tuple, pages))
    assert all(r.n_chars == len(r.text) for r in got) and any(r.text for r in got)


def test_unrepeated_texts(spark):
    root = data_root("sf0.001")
    rows = [(r.doc_id, r.text) for r in documents(spark, root)]
    expected = [(i, n, cut, spans, hashlib.sha256(kept).hexdigest()) for (i, _), (n, cut, spans, kept) in zip(rows, plain_cut(rows))]
    assert by_text(map(tuple, J.unrepeated_texts(spark, root).collect())) == by_text(expected)


@SCALES
def test_quality_report(spark, scale):
    root = data_root(scale)
    expected = []
    for r in documents(spark, root):
        n_words, *others, repeated = plain_measures(r.text)
        expected.append((r.doc_id, n_words, *others, repeated, n_words < 20 or 100 * repeated > 30 * n_words))
    got = J.quality_report(spark, root).collect()
    assert by_text(tuple(r)[:7] for r in got) == by_text(expected)
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


@SCALES
def test_nearest_vectors(spark, scale):
    root = data_root(scale)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    assert by_text(map(tuple, J.nearest_vectors(spark, root).collect())) == plain_top(rows, 5)


@SCALES
def test_packed_sequences(spark, scale):
    root = data_root(scale)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for r in documents(spark, root):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [(at, ids[at : at + 2048]) for at in range(0, len(ids), 2048)]
        expected += [(r.doc_id, at // 2048, at, len(cut), zlib.crc32(cut.tobytes())) for at, cut in cuts]
    got = J.packed_sequences(spark, root).collect()
    assert by_text((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == by_text(expected)
    filled = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


@SCALES
def test_predictions_name_the_held_out_documents(spark, scale):
    root = data_root(scale)
    texts = documents(spark, root)
    toxic, languages = J.toxicity_scores(spark, root).collect(), J.predicted_languages(spark, root).collect()
    assert by_text((r.doc_id, r.held_out) for r in toxic) == by_text((r.doc_id, in_share(r.doc_id, 5, 0)) for r in texts)
    assert by_text((r.doc_id, r.held_out) for r in languages) == by_text((r.doc_id, in_share(r.doc_id, 4, 2)) for r in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in toxic)
    assert all(0 <= r.score <= 1 and r.lang_pred for r in languages)
    without_letters = sum(not any(c.isalpha() for c in r.text or "") for r in texts)
    assert sum(r.lang_pred == "und" for r in languages) >= without_letters
