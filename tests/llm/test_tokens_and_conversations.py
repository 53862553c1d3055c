"""Byte-pair coding, token alignment and conversation repair on small rows, against libraries and brute force."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayfarer.llm import alignment, byte_pairs, conversations

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts with odd characters.
TEXTS = ["", " ", "One two.", "  two  spaces \n\n\tand tabs ", "it's we'll 'tis", "é漢字😀 x　y\x85z\x1c",
         "<|endoftext|> and <|endof", "a" * 3000, "-" * 900 + "'s", " " * 1500 + "x", "½ Ⅷ 12,345", "▁under",
         "word " * 4000, "𑷠ꟍ new letters"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTE_BPE)


def _texts(spark, extra=()):
    rows = [(i, t) for i, t in enumerate([*TEXTS, *extra])]
    return spark.createDataFrame([*rows, (None, "no id"), (90, None), (2, "One two.")], "doc_id long, text string")


def test_byte_pairs_equal_the_library(spark, library):
    docs = _texts(spark).selectExpr("*", "1 AS ids", "2 AS n_tokens", "3 AS _text")
    got = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, BYTE_BPE), BYTE_BPE).collect()
    want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens, r.decoded) for r in got) == sorted(
        (k or -1, ids, len(ids), library.decode(ids, skip_special_tokens=False)) for k, ids in want)
    assert byte_pairs.encode_texts(docs.limit(0), BYTE_BPE).count() == 0


@pytest.mark.parametrize("size", [7, 100, 1500])
def test_blocks_do_not_change_the_ids(library, monkeypatch, size):
    codec = byte_pairs.BytePairs(*byte_pairs.read_definition(BYTE_BPE))
    monkeypatch.setattr(byte_pairs, "BLOCK", size)
    draw = random.Random(size)
    parts = ["a", "th", "ing", " ", "\n", "\t", "'s", "é", "漢", "1", "=", "<|endoftext|>", " the", "́"]
    for n in range(60):
        text = "".join(draw.choices(parts[:draw.randint(1, len(parts))], k=draw.randint(1, 3000)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == np.array(ids, "<u4").tobytes()
        some = ids[draw.randint(0, 2):]  # may begin inside a character
        assert "".join(codec.decode(np.array(some))) == library.decode(some, skip_special_tokens=False)


def test_lookahead_follows_chains_of_merges():
    # ab joins first, so a text that ends in b leaves a alone; then xa may join instead.
    assert byte_pairs.lookahead([(b"a", b"b"), (b"x", b"a")]) == 2
    assert byte_pairs.lookahead([(b"x", b"a"), (b"a", b"b")]) == 1
    assert byte_pairs.lookahead([]) == 0


def test_alignment_equals_brute_force(spark):
    from sentencepiece import SentencePieceProcessor

    a = Tokenizer.from_file(BYTE_BPE)
    a.encode_special_tokens = True
    letters = byte_pairs.byte_letters()
    bytes_a = {i: bytes(letters[c] for c in t) for t, i in a.get_vocab(with_added_tokens=False).items()}
    b = SentencePieceProcessor(model_file=PIECES)

    def bytes_b(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    docs = _texts(spark, ["Repeated words, repeated words.", "unbelievable words"])
    want, counts = [], Counter()
    for row in docs.collect():
        text = row.text or ""
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = f" {text}".encode()
        if b"".join(map(bytes_a.get, ids_a)) != whole or b"".join(map(bytes_b, ids_b)) != whole:
            ids_a, ids_b = [], []
        ends_a = {int(e): i for i, e in enumerate(np.cumsum([len(bytes_a[i]) for i in ids_a]))}
        links, groups, from_a, from_b = [], [], 0, 0
        for j, end in enumerate(np.cumsum([len(bytes_b(i)) for i in ids_b])):
            if (i := ends_a.get(int(end))) is not None:
                links.append((ids_a[i], ids_b[j]))
                groups.append("|".join(",".join(map(str, x)) for x in (ids_a[from_a:i + 1], ids_b[from_b:j + 1])))
                from_a, from_b = i + 1, j + 1
        counts.update(links)
        want.append((row.doc_id or -1, len(ids_a), len(ids_b), ";".join(groups), links))
    highest = Counter()
    for (_, piece), n in counts.items():
        highest[piece] = max(highest[piece], n)
    got = alignment.with_support(alignment.align_texts(docs, BYTE_BPE, PIECES)).collect()
    assert sorted((r.doc_id or -1, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in got) == sorted(
        (k, n_a, n_b, groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for k, n_a, n_b, groups, links in want)
    assert alignment.with_support(alignment.align_texts(docs.limit(0), BYTE_BPE, PIECES)).count() == 0


def test_stretches_do_not_change_the_links():
    draw = np.random.default_rng(1)
    a, b = (np.unique(draw.integers(1, 5000, 1500)) for _ in range(2))
    want = np.intersect1d(a, b)
    for step in (10, 700, 9000):
        at_a, at_b = alignment.linked(a, b, np.arange(0, 5000, step))
        assert (a[at_a] == want).all() and (b[at_b] == want).all()


def _begins_well(roles):
    return not roles or re.fullmatch("s?(ua)*u?", roles)


def _brute_force(rows):
    """Counts, cost, audit and repaired turns of one conversation by trying every edit in order of cost."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    firsts = [role[:1] for _, role, _ in rows]
    illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(firsts, firsts[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        ways = [(cost + 2, "I", at, who, "") for who in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, out))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                ways += [(more + 2, "R", at + 1, who, text) for who in ("user", "assistant")]
                if role[:1] in ("s", "u", "a"):
                    ways.append((more, "K", at + 1, role, text))
        for price, letter, to, who, text in ways:
            if _begins_well(roles + who[0]):
                heapq.heappush(heap, (price, audit + letter, to, roles + who[0], (*out, f"{who}:{text}")))
    return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_equal_brute_force(spark):
    draw = random.Random(7)
    rows = []  # made-up chat turns with every kind of fault
    for conv in [*range(150), None]:
        for turn in range(draw.choice([1, 2, 5, 9])):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = draw.choice(["Yes.", "No!", "Well", "", " \n", None, "Why? ", f"Turn {turn}."])
            rows += [(conv, draw.choice([turn, turn, None, turn + 3]), role, text)] * draw.choice([1, 1, 1, 2])
    rows += [(500, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(700) if i != 333]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr(
        "*", "'x' AS audit", "0 AS _key", "0 AS cost")
    plans = conversations.plan_repairs(turns)
    repaired = conversations.apply_repairs(turns, plans)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repaired_digests(repaired).collect()}
    got = {r.conv_id: (*tuple(r)[1:], digests[r.conv_id]) for r in plans.collect()}
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    for conv, own in by_conv.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        assert got[conv] == _brute_force(own), conv
    assert len(got) == len(by_conv)
    assert conversations.plan_repairs(turns.limit(0)).count() == 0
    assert conversations.apply_repairs(turns.limit(0), plans.limit(0)).count() == 0
