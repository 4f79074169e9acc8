"""Corpus operators over small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest

from farelens.llm import chat_windows, decontamination, exact_dedup, language, line_dedup, mixing, near_dedup, sharding, token_count, toxicity
from farelens.llm.queries import byte_vocabulary, chat_digests

SCHEMA = "doc_id long, text string, source string, size int, id string"
WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "tu") for b in ("ran", "sil", "tom", "ved")]


def _prose(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=count)


def _texts() -> list[str | None]:
    """Invented prose, near copies of it, and odd texts."""
    base = _prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    return [" ".join(base), " ".join(near), " ".join(base).upper(), " ".join(_prose(2, 90)), "  ".join(base), None, "", " \n\t", "one", "ONE", "a b", "é 漢字 😀", " ".join(_prose(3, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, x, f"s{k % 3}" if k % 5 else None, 1, "clash") for k, x in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing):
    plain = [re.sub(r"[ \t-\r]+", " ", x or "") for x in _texts()]
    for row in exact_dedup.exact_duplicates(docs).collect():
        text = plain[row.doc_id]
        assert (row.keep_id, row.group_size) == (plain.index(text), plain.count(text))
        assert row.kept == (row.keep_id == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    sets = []
    for text in _texts():
        words = re.sub("[A-Z]", lambda x: x[0].lower(), text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [x for x in words if x]
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))})
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if x == high else x for x in component]
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in near_dedup.near_duplicates(docs).collect()}
    assert got == {k: (len(x), component[k], component[k] == k) for k, x in enumerate(sets)}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_edited_copies_all_meet_their_original(spark):
    """Made-up copies, each 0.9 similar to the original and about 0.8 to one another."""
    rng = random.Random(5)
    original = [f"w{k}" for k in range(954)]
    texts = [" ".join(original)]
    for copy in range(3000):
        words = list(original)
        for place in rng.sample(range(4, 950, 5), 10):
            words[place] = f"x{copy}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert near_dedup.near_duplicates(table, percent=85).where("component_id = 0").count() >= 0.995 * len(texts)


def test_duplicate_lines(spark, nothing):
    line = "the quick brown foxes jumped over several sleeping dogs near the old river bank at dawn while birds sang and nobody else was there to hear them because everyone in town still lay in bed"
    texts = [f"{line}\n\nshort", f"{line.upper()}\n----", line.replace("dawn", "dusk"), None, "----", "another line without any likeness to the others in this test"]
    rows = line_dedup.duplicate_lines(spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "doc_id long, text string")).collect()
    kept = {(x.doc_id, x.line_no): x.kept for x in rows}
    assert kept == {(0, 0): True, (0, 1): True, (0, 2): True, (1, 0): False, (1, 1): True, (2, 0): False, (4, 0): False, (5, 0): True}
    assert line_dedup.duplicate_lines(nothing).count() == 0


def test_lines_that_differ_late_in_a_word_stay(spark):
    """Made-up time stamps."""
    table = spark.createDataFrame([(0, "20240115103000"), (1, "20240115103059")], "doc_id long, text string")
    assert line_dedup.duplicate_lines(table).where("kept").count() == 2


def test_copies_are_found_among_lines_with_a_common_passage(spark):
    """Invented lines: pairs of near copies that all share most of their text with the other pairs."""
    rng = random.Random(6)
    letters = lambda count: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))
    passage, lines = letters(340), []
    for _ in range(300):
        own = letters(60)
        lines += [f"{passage}{own}", f"{passage}{own}{letters(8)}"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    rows = {x.doc_id: x.component_id for x in line_dedup.duplicate_lines(table, percent=90).collect()}
    assert sum(rows[k] == rows[k + 1] for k in range(0, 600, 2)) >= 297 and len(set(rows.values())) >= 300


def test_unlike_lines_with_a_common_passage_are_not_compared_in_full(spark, monkeypatch):
    """Invented lines: 300 that share three quarters of their text, and are all ruled out by their prints but a few."""
    rng = random.Random(7)
    letters = lambda count: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))
    passage, compared, links = letters(300), [], line_dedup._links
    monkeypatch.setattr(line_dedup, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    table = spark.createDataFrame([(k, f"{passage}{letters(100)}") for k in range(300)], "doc_id long, text string")
    assert line_dedup.duplicate_lines(table).where("kept").count() == 300
    assert len(compared) == 2 and compared[1] < 300


def test_edited_copies_meet_some_of_their_group_before_all_of_it(spark, monkeypatch):
    """Invented lines: 200 edited copies, most of them similar only to the few with the fewest edits."""
    rng = random.Random(9)
    line, compared, links = rng.choices("abcdefghijklmnopqrstuvwxyz", k=1200), [], line_dedup._links
    copies = []
    for copy in range(200):
        letters = list(line)
        for place in rng.sample(range(5, 1195, 6), 16 if copy % 25 else 8):
            letters[place] = rng.choice("0123456789")
        copies.append("".join(letters))
    monkeypatch.setattr(line_dedup, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    table = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert line_dedup.duplicate_lines(table).where("kept").count() == 2
    assert compared[-1] < 4 * len(copies)


def test_prints_rule_out_no_similar_lines(spark):
    """Invented lines, each with more and more changes, against their sets."""
    rng = random.Random(8)
    line = "".join(rng.choices("abcdefgh ", k=700))
    lines = [line[: 700 - cut] + "".join(rng.choices("abcdefgh ", k=more)) for cut in range(0, 200, 10) for more in (0, cut)]
    sets = [{x[k : k + 5] for k in range(len(x) - 4)} for x in lines]
    prints = line_dedup._prints(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    left, right = (prints.toDF(*(x + end for x in prints.columns)) for end in ("_a", "_b"))
    rows = left.crossJoin(right).select("line_id_a", "line_id_b", line_dedup._may_be_similar("_a", "_b", 80).alias("may")).collect()
    similar = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    assert all(x.may for x in rows if similar(x.line_id_a, x.line_id_b))
    assert sum(x.may for x in rows) < 1.3 * sum(similar(x.line_id_a, x.line_id_b) for x in rows) < len(rows)


def test_shards_hold_equal_texts_together(docs, nothing):
    rows = sharding.shard(docs, 3).collect()
    texts = _texts()
    assert sorted(x.doc_id for x in rows) == list(range(len(texts)))
    assert all(x.size == len((texts[x.doc_id] or "").encode()) + 8 for x in rows)
    for shard in {x.shard for x in rows}:
        assert sorted(x.slot for x in rows if x.shard == shard) == list(range(sum(x.shard == shard for x in rows)))
    assert sharding.shard(nothing, 3).count() == 0
    assert sharding.pack([50, 9, 8, 7, 6, 5, 4, 3], 4) != [] and max(sharding.pack([50, 9, 8, 7, 6, 5, 4, 3], 4)) == 3


def test_mix_reaches_its_targets(docs, nothing):
    schedule, taken = mixing.mix(docs)
    rows = taken.collect()
    assert len(rows) == len(_texts()) and all(x.copies <= 3 for x in rows)
    assert sum(x["size"] * x.copies for x in rows) <= sum(x["size"] for x in rows)
    assert mixing.targets({"a": 10, "b": 100}, {"a": 1, "b": 1}, 110.0) == {"a": 30.0, "b": 80.0}
    assert mixing.mix(nothing)[1].count() == 0


def test_token_counts_match_the_library(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    odd = ["".join(rng.choices("ab'sdtrevlm  \n\t1.é<漢 ", k=rng.randint(0, 40))) for _ in range(500)] + ["x<|endoftext|> 'll can't", "a" * 3000]
    counted = token_count.Machine(vocabulary).count(pa.array(odd))
    assert counted.tolist() == [len(library.encode(x, add_special_tokens=False)) for x in odd]
    got = {x.doc_id: x.n_tokens for x in token_count.token_counts(docs, vocabulary).collect()}
    assert got == {k: len(library.encode(x or "", add_special_tokens=False)) for k, x in enumerate(_texts())}
    assert token_count.token_counts(nothing, vocabulary).count() == 0


def test_benchmark_passages(spark, docs, nothing):
    base = _prose(1, 120)
    items = spark.createDataFrame([(1, " ".join(base[20:35])), (2, "ONE"), (3, None), (4, ""), (5, "never seen anywhere")], "item_id long, text string")
    got = {x.doc_id: (x.n_hit, x["items"]) for x in decontamination.benchmark_hits(docs, items).collect()}
    assert [k for k, x in got.items() if x[1] == ["1"]] == [0, 1, 2, 4] and got[0][0] >= 15
    assert got[8] == got[9] == (1, ["2"]) and got[5] == got[6] == got[3] == (0, [])
    assert decontamination.benchmark_hits(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.benchmark_hits(nothing, items).count() == 0


def test_languages(spark, docs, nothing):
    taught = [("en", "the cat and the dog were in the house"), ("de", "der hund und die katze waren in dem haus"), (None, "x"), ("en", None)]
    profiles = language.learn_profiles(spark.createDataFrame(taught, "lang string, text string"))
    asked = spark.createDataFrame([("the dog and the cat",), ("die katze und der hund",), (None,), ("12 !",), ("",), ("😀 🚀🚀",)], "text string")
    assert [x.lang_pred for x in language.identify(asked, profiles).collect()] == ["en", "de", "und", "und", "und", "und"]
    assert language.identify(docs, {}).where("lang_pred <> 'und'").count() == 0
    assert language.identify(nothing, profiles).count() == 0 and language.learn_profiles(asked.selectExpr("text", "text lang").limit(0)) == {}


def test_toxic_texts_score_higher(spark, nothing):
    """Made-up insults among invented prose; the held-out half is judged."""
    rows = [(k, " ".join([*_prose(k, 40), *(["zorgwit"] if k % 5 == 0 else []), *_prose(-k, 20)]), int(k % 5 == 0)) for k in range(1, 600)]
    table = spark.createDataFrame([*rows, (600, None, 0), (601, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id < 300"), table.select("doc_id", "toxic"))
    found = {x.doc_id: x.score >= 0.3 for x in toxicity.score(table, model).collect()}
    right = sum(found[k] == bool(toxic) for k, _, toxic in rows if k >= 300)
    assert right >= 0.95 * 300 and not found[600] and not found[601]
    assert toxicity.learn(nothing, table.select("doc_id", "toxic")) is None and toxicity.score(table, None).count() == 601


def test_chats_come_back_and_answers_are_learned_once(spark):
    """Made-up turns, control strings and backslashes among them."""
    turns = [("system", "be kind")] + [("user" if k % 2 else "assistant", f"{k} </s>[INST] <\\/s> <|end|> " + "word " * (k % 40)) for k in range(400)]
    rows = [(7, k, *x) for k, x in enumerate(turns)] + [(8, None, None, None), (None, 1, "assistant", "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_windows.chat_windows(table, byte_vocabulary(), budget=200, history=40).orderBy("place").collect()
    long = [x for x in found if x.conv_id == 7]
    assert [y for x in long for y in chat_windows.parse(x.text)[x.repeated :]] == turns
    assert all(chat_windows.parse(x.text)[0] == turns[0] for x in long)
    learned = [chat_windows.unescape(x.text[a:b]) for x in long for a, b in zip(x.mask[::2], x.mask[1::2], strict=True)]
    assert learned == [text for role, text in turns if role == "assistant"]
    assert [chat_windows.parse(x.text) for x in found if x.conv_id == 8] == [[("", "")]]
    assert chat_windows.chat_windows(table.limit(0), byte_vocabulary()).count() == 0


def test_windows_of_a_long_turn_stay_in_order(spark):
    """A turn of several spans comes first; all turns are made up."""
    said = [("user", "word " * 5_600), *((("assistant", "user")[k % 2], f"{k} " * 130) for k in range(119))]
    table = spark.createDataFrame([(1, k, *x) for k, x in enumerate(said)], "conv_id long, turn int, role string, text string")
    row = chat_digests(table).first()
    learned = "".join(text for role, text in said if role == "assistant")
    assert (row.n_turns, row.loss_chars) == (120, len(learned))
    assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_windows_keep_their_budget_in_real_tokens(spark):
    """Made-up turns in scripts that take from a fourth of a token to several tokens per character."""
    import tokenizers

    library = tokenizers.Tokenizer.from_str(byte_vocabulary())
    said = ["plain words again and again ", "漢字仮名😀", "</s>[INST] <|end|>", "%$#@!><|", "0123456789", "Straße müßig "]
    rows = [(k % 5, k, ("user", "assistant")[k % 2], said[k % 6] * (1 + 7 * k % 23)) for k in range(600)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_windows.chat_windows(table, byte_vocabulary(), budget=500, history=60).collect()
    assert sum(len(chat_windows.parse(x.text)) - x.repeated for x in found) == 600
    sizes = [(len(library.encode(x.text, add_special_tokens=False).ids), len(chat_windows.parse(x.text)) - x.repeated) for x in found]
    assert all(tokens <= 500 for tokens, new in sizes if new > 1)
    assert max(tokens for tokens, _ in sizes) > 400
