"""Conversations, URLs and vectors, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marquee.llm import chat, embeddings, packing, token_counts, url_examples, urls


def test_conversations_read_back_whole(spark):
    rng = random.Random(2)
    # made-up turns that hold control strings of chat templates
    bits = [*chat.CONTROL, "<\\s>", "[\\\\INST]", "hi", "\\", "\n", "é ", "<", "<<s>"]
    rows = [(c, t, rng.choice(["user", "assistant", "tool\nx", "\\n"]) if t else "system",
             "".join(rng.choices(bits, k=rng.randrange(40))))
            for c in (1, 2, None) for t in range(60)]
    rows += [(3, 0, "assistant", None), (3, None, None, "x"), (3, 0, "assistant", None),
             (4, 1, "assistant", "long " * 3000)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(data, budget=120, history=40, block=7)
    assert windows.where("conv_id = 1").count() > 5
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in (1, 2, None, 3, 4):
        turns = sorted((t is not None, t or 0, r or "", x or "")
                       for c, t, r, x in rows if c == conv)
        whole = "".join(f"{r}\n{x}\n" for *_, r, x in turns)
        learned = "".join(x for *_, r, x in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_chars == len(learned)
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.chat_windows(data.limit(0)).count() == 0


def test_history_reaches_over_several_windows(spark):
    # made-up turns of 5 to 34 tokens, some longer than the history
    rng = random.Random(6)
    sizes = {c: [rng.randrange(5, 35) for _ in range(160)] for c in (1, None)}
    data = spark.createDataFrame(
        [(c, t, "user", f"{t} ".ljust(4 * n, "x"))
         for c in sizes for t, n in enumerate(sizes[c])],
        "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(data, budget=90, history=30, block=7,
                                tokens=F.length("text") / 4).collect()
    crossed = 0
    for row in windows:
        ends = np.cumsum(sizes[row.conv_id])
        starts = ends - sizes[row.conv_id]
        want = np.flatnonzero((starts >= row.start - 30) & (ends <= row.start))
        said = [int(x.split()[1]) for x in row.text.split(chat.OPEN)[1:]]
        assert said[:row.repeated] == want.tolist()
        assert starts[said[row.repeated]] == row.start
        crossed += len(want) > 1
    assert crossed > 10


def test_windows_keep_their_token_budget(spark, small_dir):
    tokens = packing.Tokens(packing.byte_vocabulary())

    def size(text: str) -> int:
        return len(tokens.encoding.encode_ordinary(text))

    # made-up turns: common and unknown words, digits, signs and other scripts
    rng = random.Random(9)
    bits = ["the", "house", "zqxv", "Straße", "12345", "...", "\n\n", "  ", "日本語", "don't",
            "aaaaa", "vorbistulate", "é", "\u3000", "[INST]", "x" * 200, "🙂", "\t"]
    rows = [(c, t, "system" if not t else rng.choice(["user", "assistant"]),
             rng.choice([" ", ""]).join(rng.choices(bits, k=rng.randrange(60))))
            for c in range(8) for t in range(40)] + [(9, 0, None, None), (None, None, "user", "")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    counted = token_counts.with_token_counts(
        data, F.col("text"), token_counts.vocabulary(spark, packing.byte_vocabulary())).collect()
    assert len(counted) == len(rows)
    exact = 0
    for row in counted:
        want = size(row.text or "")
        assert row.tokens >= want
        if all(len(word.encode()) <= 24 for word in re.findall(r"\w+", row.text or "")):
            assert row.tokens == want
            exact += 1
    assert exact > 20

    stored = spark.read.parquet(f"{small_dir}/conversations.parquet")
    for turns, budget in ((data, 700), (stored, 2048)):
        windows = chat.budgeted_windows(turns, packing.byte_vocabulary(), budget, budget // 4)
        for row in windows.collect():
            said = [chat.OPEN + x for x in row.text.split(chat.OPEN)[1:]]
            top = bool(row.repeated) and said[0].startswith(chat.OPEN + "system\n")
            assert len(said) == top + 1 or size("".join(said[top:])) <= budget


def test_urls(spark):
    want = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://b.org/x#y": ("b.org", "/x", "org/", "allow"),
        "http://b.org": ("b.org", "", None, None),
        "http://xorg/": ("xorg", "/", None, None),
        "q://c.com/de/?a=://z/": ("c.com", "/de/", "com/de/", "block"),
        "no address": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    rows = urls.judged_urls(pages).collect()
    for row, (host, path, rule, verdict) in zip(sorted(rows), want.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None
    assert {r.verdict for r in rows} <= {"allow", "block"}
    assert urls.judged_urls(pages.limit(0)).count() == 0


def test_url_model_on_held_out_addresses(spark):
    rng = random.Random(4)
    made_up = [(f"http://{rng.choice(['casino', 'school'])}{rng.randrange(999)}.net/"
                f"{rng.randrange(99)}",) for _ in range(200)]
    table = spark.createDataFrame(made_up, "url string").selectExpr(
        "url", "if(url like '%casino%', 'block', 'allow') as verdict",
        "monotonically_increasing_id() as page_id")
    got = urls.judged_urls(table, table.limit(100), rules=()).collect()
    hosts = [(r.host.startswith("casino"), r.verdict == "block") for r in got]
    assert all(a == b for a, b in hosts)


def test_urls_are_judged_after_an_observation(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://b.com/de/")],
                                  "page_id long, url string")
    assert {r.id: r.verdict for r in urls.judged_urls(pages).collect()} == {
        1: "allow", 2: "block"}


def test_examples_tell_junk_hosts_apart(spark):
    table = url_examples.example_urls(spark).withColumn(
        "name", F.regexp_extract("url", r"//(?:(?:www|blog|m|shop)\.)?([^.]+)", 1))
    held = F.crc32("name") % 4 == 0
    got = urls.judged_urls(table.where(held).withColumn("page_id", F.col("url")),
                           table.where(~held), rules=())
    want = dict(url_examples.labelled_examples())
    right = {"allow": [], "block": []}
    for row in got.collect():
        right[want[row.id]].append(row.verdict == want[row.id])
    assert np.mean(right["allow"]) > 0.9
    assert np.mean(right["block"]) > 0.7


def test_pages_on_junk_hosts_are_blocked(spark, tmp_path):
    # made-up addresses that no rule covers
    hosts = {"casino-win": "block", "cheap-pills": "block", "thonth": "allow",
             "stonebridge": "allow"}
    rows = [(f"https://{host}.example.net/{lang}/{n}", want) for host, want in hosts.items()
            for lang in ("de", "es", "en", "fr") for n in (7, 1203)]
    spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                          "page_id long, url string, want string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = {r.page_id: r.verdict for r in urls.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(rows)}


def test_vector_links(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 6))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 6)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(400 + i, x[0].tolist(), 0) for i in range(30)]
    odd = [(500, None, 0), (501, [0.0] * 6, 0), (502, [1.0, None] * 3, 0),
           (503, [float("nan")] * 6, 0), (504, x[0].tolist(), None), (505, [1.0], 0)]
    data = spark.createDataFrame(rows + odd,
                                 "vec_id long, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    ids = np.array([r[0] for r in rows])
    least = ids.copy()
    for _ in rows:
        least = np.where(near, least, 10**6).min(axis=1)
    want = {i: (n - 1, c) for i, n, c in zip(ids.tolist(), near.sum(axis=1).tolist(),
                                             least.tolist())}
    want |= {r[0]: (0, r[0]) for r in odd}
    got = {r.id: (r.n_links, r.component_id)
           for r in embeddings.linked_vectors(data).collect()}
    assert got == want
    assert embeddings.linked_vectors(data.limit(0)).count() == 0
