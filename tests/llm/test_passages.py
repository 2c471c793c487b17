import random

import pytest

from orderlake.llm import passages as P
from tests.llm.corpus import documents, odd_documents, sentence


def plain_removal(texts, window=20):
    """Every window looked up in a dictionary of all earlier ones; ``texts`` in the order of documents."""
    seen, out = set(), []
    for i, text in texts:
        words = (text or "").encode().split()
        cut = [False] * len(words)
        for a in range(len(words) - window + 1):
            run = tuple(words[a : a + window])
            if run in seen:
                cut[a : a + window] = [True] * window
            seen.add(run)
        out.append((i, len(words), sum(cut), b" ".join(w for w, c in zip(words, cut) if not c).decode()))
    return out


def corpus():
    rng = random.Random(11)
    # A line and a longer passage that a third of all texts share, copies, near copies and periodic text.
    line, passage = sentence(rng, 12), sentence(rng, 70)
    texts = [sentence(rng, rng.randint(0, 90)) for _ in range(150)]
    for i in range(0, 150, 3):
        texts[i] = f"{texts[i]} {line}\n{texts[i + 1]}"
        texts[i + 2] += "\t" + " ".join(passage.split()[rng.randint(0, 9) : rng.randint(40, 70)])
    texts += texts[:20] + [t.replace("salt", "Salt", 1) for t in texts[20:50]]
    texts += ["a b " * 50, "b a " * 60, "x " * 19, "x " * 20, "x " * 21, "one\x1ftwo three " * 30, sentence(rng, 300)]
    return list(enumerate(texts))


@pytest.mark.parametrize("shard, part", [(50_000, 16), (0, 16), (300, 7)])
def test_equals_a_dictionary_of_all_windows(spark, monkeypatch, shard, part):
    monkeypatch.setattr(P, "SHARD_WORDS", shard)
    monkeypatch.setattr(P, "_PART_BITS", part)
    monkeypatch.setattr(P, "_PART", 1 << part)
    texts = corpus()
    docs = documents(spark, [(i, t, None, None, None) for i, t in reversed(texts)], extra=True)
    got = P.remove_repeated_passages(docs).collect()
    assert sorted(map(tuple, got)) == plain_removal(texts)


def test_odd_documents(spark):
    rows = odd_documents()
    got = P.remove_repeated_passages(documents(spark)).collect()
    assert len(got) == len(rows)
    once = sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0])
    assert sorted({tuple(r) for r in got if r["doc_id"] is not None}) == plain_removal(once)
    assert sorted(r["n_removed"] for r in got if r["doc_id"] is None) == [0, 400]
    assert P.remove_repeated_passages(documents(spark, [])).count() == 0


def test_automaton_finds_the_longest_earlier_run():
    rng = random.Random(4)
    passages = [[rng.choice("ab") for _ in range(rng.randint(1, 30))] for _ in range(40)]
    automaton, earlier = P.SuffixAutomaton(), set()
    for words in passages:
        for end, matched in enumerate(automaton.read(words), 1):
            assert matched == max((n for n in range(1, end + 1) if "".join(words[end - n : end]) in earlier), default=0)
            earlier |= {"".join(words[a:end]) for a in range(end)}
