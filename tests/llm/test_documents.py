"""Document operators against brute force, on small made-up rows that include
nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from marquee.llm import language, mixing, packing, perplexity, quality, repeats, simhash

SCHEMA = "doc_id long, text string, source string, n_words string"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["ox", "été", "a,", "Tee", "nine", "zu"]) + str(
        rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [_text(rng, rng.randrange(1, 120)) for _ in range(40)]
    passage = _text(rng, 30)
    out = [(i, t, f"s{i % 3}", "x") for i, t in enumerate(texts)]
    out += [(50 + i, f"{t} {passage}\n{t[:40]}", "s0", "x")
            for i, t in enumerate(texts[:15])]
    out += [(70 + i, texts[5], "s1", None) for i in range(20)]
    out += [(100, None, None, None), (101, "", None, "x"), (102, " \n\t ", "s2", "x"),
            (None, texts[3], "s1", "x"), (103, "word " * 5000, "s2", "x"),
            (104, passage, "s2", "x"), (104, passage, "s2", "x"),
            (104, texts[7], "s2", "x")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, nothing):
    first: dict[tuple, int] = {}
    for doc, text, *_ in rows:
        words = (text or "").split()
        for k in range(len(words) - 12):
            run = tuple(words[k:k + 13])
            if doc is not None:
                first[run] = min(first.get(run, doc), doc)
    want = Counter()
    for doc, text, *_ in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if doc is not None and first[tuple(words[k:k + 13])] < doc:
                gone[k:k + 13] = [True] * 13
        want[doc, " ".join(w for w, g in zip(words, gone) if not g), sum(gone)] += 1
    got = repeats.without_repeats(docs).collect()
    assert Counter((r.doc_id, " ".join((r.text or "").split()), r.n_removed)
                   for r in got) == want
    assert repeats.without_repeats(nothing).count() == 0
    kept = repeats.shortened_documents(docs)
    assert kept.columns == docs.columns
    assert kept.where("n_words = 'x'").count() > 0


def _plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = ([" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
                or [" ".join(words)] * bool(words))
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_components(docs, rows, nothing):
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(rows)
    prints = [_plain_simhash(r[1]) for r in rows]
    assert prints == [simhash.simhash((r[1] or "").encode()) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j in range(len(rows))
                     if (prints[i] ^ prints[j]).bit_count() <= 3)
                 for i in range(len(rows))]
    least = defaultdict(list)
    for row, group in zip(rows, label):
        if row[0] is not None:
            least[group].append(row[0])
    want = Counter((r[0], min(least[g])) for r, g in zip(rows, label))
    assert Counter((r.id, r.component_id) for r in got) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in want})
    assert simhash.drop_near_duplicates(nothing).count() == 0


def test_crowded_signatures_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    rng = random.Random(1)
    values = {0}
    while len(values) < 60:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(12)))
    values = sorted(values) + [(1 << 40) - 1]
    edges = simhash.similar_fingerprints(
        spark.createDataFrame([(v,) for v in values], "simhash long")).collect()
    reached, todo = {0}, [0]
    near = defaultdict(set)
    for a, b in edges:
        assert (a ^ b).bit_count() <= 3
        near[a].add(b)
        near[b].add(a)
    while todo:
        for other in near[todo.pop()] - reached:
            reached.add(other)
            todo.append(other)
    assert reached == set(values[:-1])


def test_statistics_and_rules(spark, docs, nothing):
    made_up = [(i, "good words stand here in a line of prose " + _text(
        random.Random(i), 60), "s", "x") for i in range(120)]
    made_up += [(200 + i, "### bad %%% " * 3 + _text(random.Random(i), 60)
                 .replace(" ", "$$ "), "s", "x") for i in range(60)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 200)) for r in made_up],
                                   "doc_id long, quality int")
    texts = spark.createDataFrame(made_up, SCHEMA)
    kept = quality.good_documents(texts, labels)
    assert kept.columns == texts.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))
    odd = quality.with_statistics(spark.createDataFrame(
        [(1, "a b\n\na b\nc é#", None, None), (2, None, None, None)], SCHEMA))
    s = {r.doc_id: r.statistics for r in odd.collect()}
    assert (s[1].n_words, s[1].word_chars, s[1].n_symbols, s[1].n_dup_lines) == (6, 7, 1, 1)
    assert set(s[2]) == {0}
    rng = random.Random(11)
    texts = {i: " ".join(rng.choices("ab", k=rng.randrange(60))) for i in range(60)}
    for row in quality.with_statistics(spark.createDataFrame(
            list(texts.items()), "doc_id long, text string")).collect():
        words = texts[row.doc_id].split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert row.statistics.n_repeat_words == len(again)
    assert quality.good_documents(nothing, labels.limit(0)).count() == 0


def test_toxic_documents_are_found_by_their_words(spark):
    # made-up texts; toxic ones differ from the others by three words alone
    made_up = []
    for i in range(400):
        words = _text(random.Random(i), 60).split()
        if i % 4 == 0:
            words[5:50:9] = random.Random(i).choices(["Scum,", "moron", "trash!"], k=5)
        made_up.append((i, " ".join(words), "s", "x"))
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    kept = quality.good_documents(spark.createDataFrame(made_up, SCHEMA), labels)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(400) if i % 4]


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, packing.byte_vocabulary(), 256).collect()
    want = Counter()
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 256):
            part = np.array(ids[at:at + 256], "<u4")
            want[doc, at, len(part), len(ids), part.tobytes()] += 1
    assert Counter((r.doc_id, r.start, r.length, r.doc_tokens, bytes(r.ids))
                   for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(nothing, packing.byte_vocabulary()).count() == 0


@pytest.mark.parametrize("text", ["a  b", "a \n b", "\n \nb", " x ", "foo  ", "",
                                  "it's <|endoftext|> ok　 z", "x\n\n y", "a\u00a0 b"])
def test_words_encode_like_the_whole_text(text):
    tokens = packing.Tokens(packing.byte_vocabulary())
    assert tokens.of(text) == tokens.encode(text)


def test_plan_uses_up_the_histogram():
    counts = {16: 5, 10: 40, 6: 31, 5: 12, 3: 9, 1: 2}
    used = Counter()
    for lengths, n in packing.packing_plan(counts, 16):
        assert sum(lengths) <= 16
        for length in lengths:
            used[length] += n
    assert used == counts


def test_short_documents_fill_their_sequences(spark):
    rng = random.Random(1)
    # made-up lengths: 20,000 documents without text, then short ones
    # and last some as long as a window that is no multiple of the planning step
    for lengths, window, grain, full in (
            ([1] * 20_000, 2048, 16, 0.95), (rng.choices(range(1, 90), k=3000), 2048, 16, 0.95),
            (rng.choices(range(1, 101), k=500), 100, 3, 0.9)):
        pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)],
                                       "doc_id long, start long, length long")
        packed = packing.pack(pieces, window, grain).collect()
        assert sorted(r.doc_id for r in packed) == list(range(len(lengths)))
        sequences = defaultdict(list)
        for r in packed:
            sequences[r.sequence_id].append((r.offset, r.length))
        for places in sequences.values():
            ends = [a + n for a, n in sorted(places)]
            assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= window
        # pieces of over half a window need one each
        needed = max(sum(lengths) / window, sum(2 * n > window for n in lengths))
        assert needed >= full * (len(sequences) - 1)


def test_mix_meets_targets(docs, rows, nothing):
    found = mixing.document_copies(docs)
    got = found.collect()
    assert len(got) == len(rows)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, found.collect()), key=str)
    sums = defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 2
        sums[r.source_size, r.target] += r.copies * r.size
    total = sum(r.size for r in got)
    assert sum(t for _, t in sums) == pytest.approx(1.5 * total)
    largest = defaultdict(int)
    for r in got:
        largest[r.source_size, r.target] = max(largest[r.source_size, r.target], r.size)
    assert all(abs(words - target) <= largest[size, target]
               for (size, target), words in sums.items())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(nothing).count() == 0


def test_capped_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 0)],
                                  "source string, source_size long")
    got = {r.source: r.target for r in mixing.capped_targets(sizes).collect()}
    # weights 3, 1, 2, 3: a is capped at 20 and c at 0, b and null share 2245
    assert got == {"a": 20, "c": 0, None: 1000, "b": pytest.approx(1245)}


def test_languages_of_held_out_texts(spark):
    words = {"en": ["the", "and", "with", "thing"], "de": ["der", "und", "für", "schön"]}
    rng = random.Random(0)
    made_up = [(i, " ".join(rng.choices(words[lang], k=20)), lang)
               for i, lang in enumerate(["en", "de"] * 40)]
    made_up += [(90, None, "en"), (91, "12 !?", "de"), (92, "und der", None)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, lang string")
    model = language.log_probabilities(language.ngram_counts(docs.where("doc_id < 40")))
    got = {r.id: r for r in language.predict_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in made_up[40:80])
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und", "und", "de"]
    none = language.log_probabilities(language.ngram_counts(docs.limit(0)))
    assert {r.lang_pred for r in language.predict_language(docs, none).collect()} == {"und"}


def test_many_languages_are_compared_in_blocks(spark):
    # made-up languages: each writes one character of its own
    made_up = [(i, chr(0x4E00 + i % 300) * 9, f"l{i % 300:03}") for i in range(600)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, lang string")
    counts = language.ngram_counts(docs.where("doc_id < 300"))
    model = language.log_probabilities(counts)
    assert [len(part.names) for part in model] == [256, 44]
    got = language.predict_language(docs, model).collect()
    assert {r.id: r.lang_pred for r in got} == {i: lang for i, _, lang in made_up}
    whole = language.predict_language(docs, language.log_probabilities(counts, 300))
    scores = {r.id: r.score for r in whole.collect()}
    assert all(r.score == pytest.approx(scores[r.id]) for r in got)


def test_class_model_beats_single_words(spark, docs, rows, nothing):
    rng = random.Random(5)
    made_up = [(i, " ".join(rng.choice(["red", "blue", "dry"]) + " "
                            + rng.choice(["cat", "dog", "fox"]) for _ in range(30)))
               for i in range(80)]
    texts = spark.createDataFrame(made_up, "doc_id long, text string")
    model, counts = perplexity.fit_class_model(
        texts.where("doc_id < 60"), classes=4, clustered=5, frequent=4)
    held = perplexity.score_texts(texts.where("doc_id >= 60"), model, counts).collect()
    assert all(r.score > r.base_score + 5 for r in held)
    assert all(r.n_known == r.n_tokens == 61 for r in held)
    seen = Counter(word for i, text in made_up[:60] for word in [*text.split(), None])
    for r in held:
        assert r.base_score == pytest.approx(sum(
            math.log10((seen[word] + 1) / (60 * 61 + len(seen) + 1))
            for word in [*made_up[r.id][1].split(), None]))
    assert len(perplexity.score_texts(docs, model, counts).collect()) == len(rows)
    empty, none = perplexity.fit_class_model(nothing)
    assert perplexity.score_texts(docs, empty, none).count() == len(rows)


def test_rare_words_have_classes_of_their_own(spark):
    # made-up words of one shape: nouns follow "the", verbs follow "to"
    rng = random.Random(8)
    places = [int(60 * rng.random() ** 2) for _ in range(8000)]
    made_up = [(i, " ".join(f"the n{a}x to v{b}x" for a, b in zip(
        places[20 * i:20 * i + 20], places[4000 + 20 * i:4020 + 20 * i])))
        for i in range(200)]
    texts = spark.createDataFrame(made_up, "doc_id long, text string")
    model, others = perplexity.fit_class_model(
        texts.where("doc_id < 160"), classes=6, clustered=14, frequent=40)
    ids = perplexity.WordIds()
    kind = {r.word: r["class"] for r in others.collect()}
    nouns, verbs = ({kind[w] for w in ids.of([b"%s%dx" % (c, k) for k in range(60)])
                     .view(np.int64).tolist() if w in kind} for c in (b"n", b"v"))
    assert nouns and verbs and not nouns & verbs
    held = perplexity.score_texts(texts.where("doc_id >= 160"), model, others).collect()
    assert all(r.score > r.base_score + 0.45 * r.n_tokens for r in held)


def test_contexts_take_one_row_a_word_and_block(spark):
    texts = perplexity.word_ids(spark.createDataFrame(
        [(1, "red cat red dog red fox"), (2, "red dog")], "doc_id long, text string"))
    found = perplexity.word_contexts(
        texts.coalesce(1), np.empty(0, np.uint64), np.arange(perplexity.SHAPES)).collect()
    assert len(found) == len({"red", "cat", "dog", "fox", perplexity.END})
    assert sum(len(r.around) for r in found) == 2 * 10
