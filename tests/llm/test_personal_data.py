"""Personal data against the plain patterns, and what message passing adds.
All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from marquee.llm import personal_data
from marquee.llm.personal_data import KINDS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


PHONE = r"\+1 \([0-9]{3}\) 555-[0-9]{4}"


def _holds(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        twice = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
        return 14 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return True


def _plain(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                  for m in re.finditer(PATTERNS[kind], text) if _holds(kind, m[0]))


def test_patterns_on_random_texts():
    rng = random.Random(5)
    bits = ["@", ".", "-", "+", " ", "(", ")", "a", "Z_", "1", "25", "256", "0001", "7" * 9,
            "4111 1111-1111 1111", "4111111111111111", "a.b@c.d", "+1 (202) 555-0143", "é",
            "1.2.3.4", "%", "\n", "٣"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randrange(16)))
        want = _plain(text)
        assert personal_data.pattern_spans(text) == want, text
        found += len(want)
    assert found > 5000
    # linear on long runs
    for run in ("a", "1", "@", "+1", "1.", "a@", "1 ", "(", "a@b."):
        text = run * 200_000
        personal_data._nodes(text, personal_data.pattern_spans(text))


def _number(rng, digits: int) -> str:
    return "".join(str(rng.randrange(10)) for _ in range(digits))


def test_documents_and_repeated_numbers(spark, tmp_path):
    rng = random.Random(6)
    texts = []
    for i in range(400):
        phone = f"({_number(rng, 3)}) 555-{_number(rng, 4)}"
        words = [f"word{chr(97 + rng.randrange(26))}" for _ in range(30)]
        words[rng.randrange(30)] = f"+1 {phone}"
        words[rng.randrange(30)] = rng.choice([f"a{i}@example.org", f"10.0.0.{i % 256}!", "№"])
        words[rng.randrange(30)] = f"{_number(rng, 3)}-{_number(rng, 5)}"
        words[rng.randrange(30)] = f"§{rng.randrange(99)}."
        texts.append(" ".join(words))
    # the number comes again, far away and without its country code
    again = "Call +1 (202) 555-0143 today. " + "Nothing else here. " * 50 + "Or 555-0143, please."
    rows = list(enumerate([*texts, again, None, "", again])) + [(0, texts[0])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    recovered = 0
    for r in got:
        spans = _plain(dict(rows)[r.doc_id] or "")
        listed = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(k == want for _, k, _ in spans) for want in range(4)]
        assert set(listed) <= set(r.spans.split(","))
        # the pattern loses a phone number that another number follows
        for span in set(r.spans.split(",")) - {"", *listed} if r.doc_id < 400 else ():
            kind, start, end = span.split(":")
            assert kind == "phone"
            whole = next(m for m in re.finditer(PHONE, texts[r.doc_id])
                         if m.start() <= int(start) and int(end) <= m.end())
            recovered += whole.span() == (int(start), int(end))
    lost = sum(len(re.findall(PHONE + " [0-9]", text)) for text in texts)
    assert recovered > lost / 2 > 0
    at = again.rindex("555-0143")
    for r in got:
        if r.doc_id in (400, 403):
            assert r.spans == f"phone:5:22,phone:{at}:{at + 8}"


def test_similar_words_decide_unclear_ones():
    words = np.zeros((personal_data.BUCKETS, personal_data.LABELS))
    field = personal_data.Field(words, np.zeros((5, 5)), 2.0 * np.eye(5))
    graph = personal_data._Graph(np.zeros((4, personal_data.FEATURES), int),
                                 np.array([3, 0, 0, 0]), np.empty(0, int),
                                 np.array([[0, 1], [0, 2]]))
    chance = personal_data.settled_labels(graph, field)
    assert chance[:3].argmax(axis=1).tolist() == [3, 3, 3]
    assert np.allclose(chance[3], 0.2)
    assert np.isclose(chance[1, 3], np.exp(2) / (np.exp(2) + 4), atol=1e-3)


def test_no_documents(spark):
    data = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_data(data).count() == 0
