"""Near duplicates, decontamination, chat snapshots and packing against plain Python versions.
All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import xxhash

from latentrec.llm.components import connected_components
from latentrec.llm.conversations import collapse_snapshots, render_chat
from latentrec.llm.decontaminate import contaminated_documents, drop_contaminated
from latentrec.llm.packing import pack_documents, word_encoder
from latentrec.llm.simhash import close_fingerprints, near_duplicate_groups, one_per_group, simhash

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_close_fingerprints_finds_every_pair(spark):
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(60)}
    prints |= {p ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for p in prints for _ in range(3)}
    prints |= {i for i in range(700)} | {(1 << 64) - 1 - i for i in range(5)}  # a posting list beyond the compared size
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fingerprint long, id long")
    for bits in (1, 2):
        found = {tuple(sorted(r)) for r in close_fingerprints(table, bits).collect()}
        assert found == {(i, j) for j, b in enumerate(prints) for i, a in enumerate(prints[:j]) if (a ^ b).bit_count() <= bits}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(131, 129), (7, 7)]
    out = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert out == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 130), 131]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(5, " ".join(words)), (3, " ".join(words).upper()), (9, " ".join(words[:-1] + ["x"])), (4, "other text"), (8, None), (6, ""), (4, "other text")]
    out = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(int(out[d].fingerprint, 16) == simhash(t or "") for d, t in rows)
    assert (out[5].component_id, out[3].component_id, out[8].component_id, out[6].component_id) == (3, 3, 6, 6)
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in rows if out[d].component_id == d)


def test_simhash_counts_every_bit():
    text = "The cat sat  on\tthe mat and the cat sat on it"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("ONE two") in (xxhash.xxh64_intdigest("one two", 42),) and simhash(" \n") == 0


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "A shop sells 12 red apples for 30 dollars and then 12 green pears for 7 dollars more, what does each buyer pay?"
    same = question.replace("12", "55").replace("30", "81").replace("7 ", "9 ")
    mixed = question.replace("12 green", "13 green")  # the question has the same number twice
    rows = [(1, f"Some intro. {question} Some end."), (2, f"intro, {same.upper()}"), (3, mixed), (4, "nothing of the kind " * 9), (5, None), (6, ""), (1, "more text")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, question), (8, question), (9, None), (10, "too short")], "item_id long, text string")
    found = contaminated_documents(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(1, 7)} and {r.doc_id for r in found} <= {1, 2, 3}
    windows = {r.doc_id: r.n_windows for r in found}
    assert windows[2] > windows.get(3, 0)
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} >= {4, 5, 6}
    assert contaminated_documents(documents, benchmark.where("false")).count() == 0


def test_short_and_number_heavy_questions_are_found_as_they_are(spark):
    # Made-up questions and documents.
    sums = "Add 3 km, 4.5 km and 12 to 7, 8, 9, 10, 11 and then 1,000 for Anna Berg in Rome."
    questions = {1: "What is the capital of France?", 2: "Solve 3x + 5y = 12, 2x - 7y = 4.", 3: sums, 4: "", 5: None}
    rows = [f"He asked: {q} Nobody knew." for q in (questions[1], questions[2], sums)]
    rows += ["Then Anna said What is  the capital of France", "What is the capital of Spain?", "Solve 3x + 5y = 12, 2x - 7y = 5.", sums.replace("8", "6"), None, ""]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(documents, benchmark).collect()} == {(0, 1), (1, 2), (2, 3), (3, 1)}
    short = benchmark.union(spark.createDataFrame([(6, "nobody")], "item_id long, text string"))
    assert {r.doc_id for r in contaminated_documents(documents, short).where("item_id = 6").collect()} == {0, 1, 2}
    assert drop_contaminated(documents, short).count() == 5 and drop_contaminated(documents, short, min_item_words=1).count() == 5
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == {4, 5, 6, 7, 8}


def test_leaks_in_any_case_with_any_names_and_of_all_items(spark):
    # Made-up questions.
    question = "How many red apples does Anna give to Peter when she has 12 apples and keeps 5 of them for herself today?"
    longer_name = question.replace("Anna", "Maria Clara Berg")
    texts = [question, question.lower(), question.upper(), longer_name, question.replace("12", "31").replace("Peter", "Paul"), "No apples here. " * 9]
    documents = spark.createDataFrame([(i, f"So: {t} Well.") for i, t in enumerate(texts)], "doc_id long, text string")
    other = "Which of the many red apples does Anna give to Peter when she has 12 apples and keeps 5 of them?"
    benchmark = spark.createDataFrame([(7, question), (8, question), (9, other), (10, "Not found anywhere at all, this one here.")], "item_id long, text string")
    out = contaminated_documents(documents, benchmark).collect()
    assert {r.doc_id for r in out} == {0, 1, 2, 3, 4} and {r.item_id for r in out} == {7, 8, 9}
    windows = {d: sum(r.n_windows for r in out if r.doc_id == d and r.item_id == 7) for d in range(5)}
    assert windows[1] == windows[2] == windows[0] == len(question.split()) - 12
    assert windows[3] >= len(question.split()) - 13


def test_leaks_match_a_plain_search(spark):
    # Made-up lower-case sentences without numbers, in which a leak is a run of equal words.
    pick = random.Random(12)
    sentence = lambda n: [pick.choice("abcdefgh") for _ in range(n)]
    items = {i: sentence(pick.choice([1, 2, 4, 7, 9, 13, 20])) for i in range(12)}
    texts = {}
    for d in range(60):
        copied = items[pick.randrange(12)]
        at = pick.randrange(len(copied))
        texts[d] = sentence(pick.randrange(6)) + copied[at : at + pick.choice([3, 9, 13, 20])] + sentence(pick.randrange(6))
    frame = lambda rows, key: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{key} long, text string")
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    size = {i: min(13, len(w)) for i, w in items.items()}
    pairs = {(d, i) for d, t in texts.items() for i, w in items.items() if runs(t, size[i]) & runs(w, size[i])}
    out = contaminated_documents(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {r.doc_id for r in out} == {d for d, _ in pairs} and {r.item_id for r in out} == {i for _, i in pairs}
    members = {}
    for r in out:
        members.setdefault(r.class_id, set()).add(r.item_id)
    assert {(r.doc_id, i) for r in out for i in members[r.class_id]} == pairs


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|> bye")]
    logs = {1: talk[:2], 2: talk, 3: talk[:1], 4: talk, 5: [("user", "hi"), ("assistant", "other")], 6: talk[1:]}
    rows = [(c, 10 * i, *t, 0) for c, ts in logs.items() for i, t in enumerate(ts)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, turns int")
    out = {r.conv_id: r for r in render_chat(collapse_snapshots(table)).collect()}
    assert sorted(out) == [2, 5, 6]
    assert out[2].chat.count("<|im_end|>") == out[2].n_turns == 4 and out[2].chat.startswith("<|im_start|>user\nhi<|im_end|>\n")
    assert collapse_snapshots(table.where("false")).count() == 0


def test_word_by_word_ids_are_the_tokenizers_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    rows = ["", "Hello, world. I'm <|endoftext|> H̱ x́,. ẞ Σ ΑΣ, 12.5kg a\x85b a\xa0b \x1ca İI, ſ 'S don't.", "日本語,テスト。 ﬁ, Été*** ǅ"]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in rows]
    assert word_encoder(TOKENIZER)(rows) == expected


def test_packing_is_an_exact_round_trip(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(["the", "of", "unlikely", "word."], k=pick.choice([0, 3, 200, 900, 5000])))) for i in range(120)] + [(200, None)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), TOKENIZER).collect()
    encode = word_encoder(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        ids, at = encode([text or ""])[0] + b"\2\0\0\0", 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) // 4 and p.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + p.length)])
            at += p.length
        assert at == len(ids) // 4
    padded = 0
    for ps in by_sequence.values():
        ps.sort(key=lambda p: p.offset)
        assert [p.offset for p in ps] == [sum(q.length for q in ps[:i]) for i in range(len(ps))]
        padded += sum(p.length for p in ps) != ps[0].context
    assert padded <= 1
