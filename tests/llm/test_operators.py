"""Corpus operators against brute force and exact round trips, on small rows with odd ones."""

import glob
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import bpe, chat, components, decontamination, fingerprints, lines, near_duplicates, quality, sharding, training_order, urls
from tidepool.session import shared_dir

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string"


def prose(seed, count=60):
    """Made-up words in an order that the seed decides."""
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def documents(spark, texts):
    """One row per text, with a column that clashes with names the operators add."""
    rows = [(i, t, None if i % 3 else "en", "s", len(t) if t else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "  \n ", "one", "É é ΑΣ <|startoftext|> don't!!", "a" * 3000]


def test_encoding_equals_the_tokenizers_library_and_decodes(spark):
    texts = [*ODD, "Thatble's ofthe12 ... \x1c!", prose(1), prose(1)]
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    encoded = bpe.encode(documents(spark, texts), path)
    rows = bpe.decode(encoded, path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert bpe.digests(documents(spark, []), path).count() == 0


def test_exact_merging_of_long_words_equals_that_of_short_ones():
    words = bpe.vocabulary_at(bpe.vocabulary_path())
    for seed in range(50):
        word = "".join(random.Random(seed).choices("abehinorst", k=30)).encode()
        assert words.merge([word], [True])[0] == words.merge_long(word, True)


def test_contaminated_words_equal_a_search_for_every_window(spark):
    items = [prose(7, 40), prose(8, 20), "tiny item here", "", None, prose(7, 40)]
    texts = [*ODD, prose(1) + " " + " ".join(items[0].split()[5:25]), items[1], "x tiny ITEM, here y", prose(2)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for at_once in (10, 10**6):  # many automata or one
        found = decontamination.find_hits(documents(spark, texts), benchmark, words_at_once=at_once).orderBy("doc_id").collect()
        for row, text in zip(found, texts, strict=True):
            words, hit, holders = decontamination.words_of(text), set(), set()
            for number, item in enumerate(items):
                own = decontamination.words_of(item)
                for window in [own[i : i + 13] for i in range(max(1, len(own) - 12))] if own else []:
                    for at in range(len(words) - len(window) + 1):
                        if words[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            holders.add(number)
            assert {i for start, stop in row.hit_spans for i in range(start, stop)} == hit
            assert (row.n_words, set(row.hit_items)) == (len(words), holders)
    unnamed = spark.createDataFrame([(None, items[0]), (1, items[0])], benchmark.schema)
    for at_once in (10, 10**6):
        found = decontamination.find_hits(documents(spark, [items[0]]), unnamed, words_at_once=at_once).first()
        assert (found.hit_spans, found.hit_items) == ([[0, 40]], [1])
    cleaned = {r.doc_id: r.text for r in decontamination.remove_passages(documents(spark, texts), benchmark).collect()}
    assert cleaned[8] == "x  y" and cleaned[9] == texts[9]
    assert decontamination.drop_contaminated(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_quality_is_learned_from_labelled_neighbours(spark):
    good, junk = [prose(i) for i in range(60)], [prose(i).upper().replace(" ", "!! ") for i in range(60)]
    texts = [t for pair in zip(good, junk) for t in pair]
    labels = spark.createDataFrame([(i, (i + 1) % 2, None) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    rows = quality.score(docs, quality.learn_from(docs, labels)).withColumn("held", quality.held_out()).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows if r.held)
    odd = quality.score(documents(spark, ODD), quality.learn_from(docs, labels.limit(0))).collect()
    assert [r.score for r in odd] == [0.5] * len(ODD)


def test_texts_of_one_form_are_told_apart_by_their_words(spark):
    other = [f"v{w[1:]}" for w in WORDS]  # the same lengths and classes of characters
    letters = lambda text: text.translate(str.maketrans("0123456789", "abcdefghij"))
    texts = [letters(" ".join(random.Random(i).choices((WORDS, other)[i % 2][:80], k=60))) for i in range(240)]
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(len(texts))], "doc_id long, quality int")
    docs = documents(spark, texts)
    rows = quality.score(docs, quality.learn_from(docs, labels)).withColumn("held", quality.held_out()).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows if r.held)
    assert quality.score(documents(spark, []), quality.learn_from(documents(spark, []), labels)).count() == 0


def test_votes_equal_those_of_comparing_one_by_one():
    texts = [prose(i, 5 + i % 50) for i in range(100)] + [prose(1, 6)] * 30  # copies are equally near
    labels = [i % 3 % 2 for i in range(len(texts))]
    model = quality.learn(texts, labels, np.ones(quality.N_WORDS, np.float32))
    asked = [*ODD, prose(1, 6), prose(500)]
    for score, vector in zip(model.scores(asked), model.project(asked), strict=True):
        near = [float(vector @ v) for v in model.vectors]
        least = sorted(near)[-quality.NEIGHBOURS] - 1e-5
        votes = [(max(n, 1e-6), label) for n, label in zip(near, labels) if n >= least]
        assert score == pytest.approx(sum(n * label for n, label in votes) / sum(n for n, _ in votes), abs=1e-3)


def test_words_are_counted_in_whole_texts_of_any_length():
    text = "Été hello, WORLD\nhello " * 100_000  # longer than one piece
    counts = quality.word_counts([text, "été Hello world hello", None])
    assert counts[0].sum() == 400_000 and (counts[0] > 0).sum() <= 4 and counts[2].sum() == 0
    assert counts[1].sum() == 4


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 80).split()
    texts = [*ODD, " ".join(base), " ".join(base).upper(), " ".join([*base, "end"]), " ".join(["start", *base, "end"]), prose(2), "one"]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), words=3, percent=85).collect()}
    assert [rows[i].component_id for i in range(6, 12)] == [6, 6, 6, 6, 10, 3]
    assert [rows[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 0, 1] and all(rows[i].kept for i in range(6))
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0


def test_near_copies_of_one_text_are_linked_as_by_comparing_all(spark):
    base, texts = prose(1, 100).split(), []
    for seed in range(120):  # from nearly equal to clearly different
        changed, draw = list(base), random.Random(seed)
        for at in draw.sample(range(100), seed % 9):
            changed[at] = draw.choice(WORDS)
        texts.append(" ".join(changed))
    texts = texts[8:] + texts[:8]
    sets = [{tuple(t.split()[i : i + 3]) for i in range(98)} for t in texts]
    component = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates.near_duplicates(documents(spark, texts), words=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == component and len(set(component)) > 10


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3), (1, 2)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(found) == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


def test_repeated_lines_keep_their_first_occurrence(spark):
    line, other = prose(3, 50), prose(4, 50)
    texts = [*ODD, f"{line}\nshort", f"{other}\n{line.upper()}!\nshort", line, f"{other}\nnew words stand in here"]
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == ODD
    assert rows[6].text == texts[6] and rows[7].text == f"{other}\nshort" and 8 not in rows
    assert rows[9].text == "new words stand in here" and rows[9].n_chars == len(rows[9].text)
    long_line = prose(9, 500)
    near = spark.createDataFrame([(0, long_line), (1, f"{long_line} changed")], "doc_id long, text string")
    assert [r.doc_id for r in lines.drop_repeated_lines(near).collect()] == [0]
    assert lines.drop_repeated_lines(documents(spark, [])).count() == 0


def distance(a, b):
    """Edit distance between two lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_most_lines_with_a_twentieth_of_their_words_changed_are_found_and_no_others(spark):
    rng = random.Random(7)
    texts, changed, vocabulary = [], {}, prose(1, 5000).split()
    for length in (20, 40, 60, 100, 200, 600):
        for seed in range(60):
            words = prose(1000 * length + seed, length).split()
            texts.append(" ".join(words))
            for share in (0.05, 0.2):
                at = set(rng.sample(range(length), int(share * length)))
                changed[len(texts)] = (length, share)
                texts.append(" ".join(rng.choice(vocabulary) if i in at else w for i, w in enumerate(words)))
    kept = {r.doc_id for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert kept >= set(range(len(texts))) - changed.keys()
    assert all(i in kept for i, (_, share) in changed.items() if share > 0.1)
    for length in (20, 40, 60, 100, 200, 600):
        near = [i not in kept for i, found in changed.items() if found == (length, 0.05)]
        assert sum(near) >= 0.9 * len(near), length


def test_every_line_with_a_tenth_of_its_words_edited_is_found(spark):
    rng, texts = random.Random(3), []
    for seed in range(300):
        words = prose(5000 + seed, rng.choice([10, 11, 19, 20, 35, 60, 150])).split()
        texts.append(" ".join(words))
        for at in rng.sample(range(len(words)), len(words) // 10):
            words[at] = f"new{at}"
        texts.append(" ".join(words))
    texts += [prose(1, 9), f"{prose(1, 9)} more", "so so so so so so so so so so", "so so so so then so so so so so"]
    kept = {r.doc_id for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert kept == set(range(0, len(texts), 2))


def test_similar_lines_are_grouped_as_by_comparing_all(spark):
    base, texts = prose(2, 40).split(), []
    for seed in range(90):  # copies of one line with none to six words changed, some linked only through others
        changed, draw = list(base), random.Random(seed)
        for at in draw.sample(range(40), 2 + seed % 5):
            changed[at] = draw.choice(WORDS)
        texts.append(" ".join(changed))
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if distance(texts[a].split(), texts[b].split()) <= 4:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    kept = {r.doc_id for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert kept == set(group) and 10 < len(kept) < 80


def test_equal_lines_of_any_language_and_kind_are_found(spark):
    chinese = "我们每天早上都会一起在公园里散步然后去喝一杯热茶再慢慢走回家"
    texts = ["Click here now", "click here, now!", chinese, chinese + "。", "Yes.", "Yes.", chinese[:20] + "新" + chinese[20:], chinese[::-1]]
    assert [r.doc_id for r in lines.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 2, 4, 5, 7]


def test_lines_with_hardly_any_spaces_are_similar_to_those_with_a_few_more(spark):
    texts = []
    for seed in range(12):  # made-up lines of Chinese characters
        chars = "".join(chr(0x4E00 + k) for k in random.Random(seed).sample(range(3000), 82))
        texts += [f"{chars[:41]} {chars[41:]}", f"{chars[:20]} {chars[20:41]} {chars[41:55]} {chars[55:70]} {chars[70:]}"]
        texts += [f"{chars[:12]} {chars[12:24]} {chars[24:36]} {chars[36:48]} {chars[48:60]} {chars[60:72]} {chars[72:]}"]
    kept = [r.doc_id for r in lines.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [i for i in range(len(texts)) if i % 3 != 1]


def test_a_line_in_very_many_documents_and_its_near_copies(spark):
    line = prose(5, 60)
    texts = [f"{line}\n{prose(100 + i, 12)}" for i in range(1500)] + [f"{line} extra{i}" for i in range(300)]
    rows = lines.drop_repeated_lines(documents(spark, texts)).collect()
    assert len(rows) == 1500 and sum(line in r.text for r in rows) == 1


def test_lines_apart_from_the_first_of_their_group_are_compared_with_each_other(spark):
    blocks = [prose(seed, 5) for seed in range(8)]  # menus with the same entries in other orders
    texts = []
    for seed in range(6):
        order = random.Random(seed).sample(blocks, 8)
        words = " ".join(order).split()
        texts += [" ".join(words), " ".join([words[1], words[0], *words[2:]])]
    kept = [r.doc_id for r in lines.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [0, 2, 4, 6, 8, 10]


def test_a_large_group_of_near_copies_takes_few_comparisons_and_no_python_workers(spark, monkeypatch):
    base, texts, compared = prose(6, 40).split(), [], []
    for seed in range(600):
        changed, draw = list(base), random.Random(seed)
        for at in draw.sample(range(40), 3):
            changed[at] = f"new{seed}"
        texts.append(" ".join(changed))
    staged = lines.staged

    def counted(df, label, *options):
        out = staged(df, label, *options)
        compared.extend([out.count()] if label == "line-pairs" else [])
        return out

    monkeypatch.setattr(lines, "staged", counted)
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", None)
    texts.append(" ".join(base))
    assert lines.drop_repeated_lines(documents(spark, texts)).count() == 1
    assert sum(compared) < 60 * len(texts), compared


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    texts = [*ODD[:5], *[prose(i, 5 + i % 40) for i in range(300)], *[prose(1)] * 200]
    rows = sharding.shards(documents(spark, texts), count=8).collect()
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(8)}
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) < 0.06 * sum(sizes) / 8 + 2 * 400
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    assert sharding.shards(documents(spark, []), count=8).count() == 0


def test_fingerprints_follow_words_and_their_order(spark):
    words = prose(5, 300).split()
    texts = [" ".join(words), " ".join(words), " ".join(words[:150] + prose(6, 150).split()), prose(7, 300), *ODD]
    rows = documents(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("codes")).orderBy("doc_id")
    codes = [r.codes for r in rows.collect()]
    frame = spark.createDataFrame([(codes[0], c) for c in codes], "a array<int>, b array<int>")
    near = [r[0] for r in frame.select(fingerprints.likeness("a", "b")).collect()]
    assert near[0] == near[1] == 1 and near[1] > near[2] > near[3] and codes[4] == codes[5] == codes[6] == []


def test_url_rules_reach_aliases_and_allowing_wins(spark):
    pages = [
        (1, "https://www.Example.org/es/1?x#y", None), (2, "http://example.org/en/2", ""), (3, None, None), (4, "no scheme", None),
        (5, "https://a.net/1", '<link rel="canonical" href="https://bad.com/de/7">'), (6, "https://b.net/", '<link href="/x" rel=canonical>'),
        (7, "https://c.net/", '<meta http-equiv="refresh" content="0; url=https://bad.com/de/7"><link rel=canonical href="https://ok.org/">'),
        (8, "https://d.net/1", '<link rel="canonical" href="//bad.com/de/8">'),
    ]
    rows = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), urls.RULES).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("www.example.org", "/es/1", "example.org/es/") and rows[3].host == ""


def test_aliases_tell_queries_apart_and_resolve_relative_targets(spark):
    link = lambda target: f'<link rel="canonical" href="{target}">'
    pages = [
        (1, "https://a.net/go?to=A", link("https://bad.com/de/7")), (2, "https://a.net/go?to=B", link("https://b.net/fine")), (3, "https://b.net/fine", None),
        (4, "https://c.net/x/old.html", link("next.html")), (5, "https://c.net/x/next.html", link("https://bad.com/de/7")),
        (6, "https://d.net/x/y/z", link("../w?a=1&amp;b=2")), (7, "https://d.net/x/w?a=1&b=2", link("https://bad.com/de/7")),
        (8, "https://e.net/p?id=1", link("?id=3")), (9, "https://e.net/p?id=3", link("https://bad.com/de/7")), (10, "https://e.net/p?id=2", None),
        (11, "https://f.net/", link("/out?to=https://bad.com/de/7")),
    ]
    rows = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), urls.RULES).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {1, 4, 5, 6, 7, 8, 9}


def test_chat_examples_hold_all_turns_before_one_reply(spark):
    # Made-up turns; some texts hold control strings.
    odd = "<|user|>\n</s> [INST] <\\|x|> \\"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", "bye"), (1, 4, "user", "?"), (2, None, None, odd)]
    turns += [(None, 0, "assistant", "<</s>"), (3, 0, "assistant|", "a|>b"), (3, 1, "assistant", ""), (3, 1, "assistant", "")]
    table = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, example int")
    by_id = {c: [(r or "", t or "") for i, _, r, t in turns if i == c] for c in (None, 1, 2, 3)}
    found = {(r.conv_id, r.example): r for r in chat.expand(table).collect()}
    ends = {None: [1], 1: [2, 4, 5], 2: [1], 3: [2, 3]}  # turns in each example
    assert found.keys() == {(c, n) for c, own in ends.items() for n in range(1, len(own) + 1)}
    for (conversation, number), row in found.items():
        held = by_id[conversation][: ends[conversation][number - 1]]
        assert list(chat.read_turns(row.text)) == held
        if held[-1][0] == "assistant":
            assert chat.unescape(row.text[row.loss_start : row.loss_end]) == held[-1][1]
        else:
            assert row.loss_start is row.loss_end is None
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in chat.digests(table).collect():
        own = by_id[row.conv_id]
        replies = "".join(t for r, t in own if r == "assistant")
        whole = [len(r.text) for (c, _), r in found.items() if c == row.conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha(replies))
        assert (row.formatted_chars, row.n_examples) == (sum(whole), len(whole))
    assert chat.expand(table.limit(0)).count() == chat.digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_slots_are_a_permutation(count):
    assert sorted(training_order.slots(np.arange(count), count, key=3).tolist()) == list(range(count))


def test_shards_read_by_arithmetic_give_the_texts_back(spark, scratch):
    out, path = os.path.join(scratch, "shards"), training_order.vocabulary_path()
    texts = [*ODD, "<|endoftext|> 漢字 \x00\r\n", *[prose(i, 1 + i) for i in range(80)], prose(1), prose(1)]
    table = documents(spark, texts).repartition(3)
    rows = training_order.write_shards(table, out, key=1, vocabulary=path, length=100, shard_sequences=7).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert len(glob.glob(f"{out}/shard=*/part-*")) == -(-len(rows) // 7)
    ids = []
    for row in rows:  # in packing order
        (file,) = glob.glob(f"{out}/shard={row.shard}/part-*")
        ids.append(np.fromfile(file, training_order.ID, 100, offset=row.byte_offset))
    ids = np.concatenate(ids)
    ids = ids[ids != training_order.PADDING]
    ends = np.flatnonzero(ids == training_order.END_OF_TEXT)
    assert ends[-1] == len(ids) - 1
    library = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    library.encode_special_tokens = True
    found = sorted(part[part != training_order.END_OF_TEXT].tolist() for part in np.split(ids, ends + 1)[:-1])
    assert found == sorted(library.encode(t or "", add_special_tokens=False).ids for t in texts)
    assert sorted(map(training_order.vocabulary_at(path).decode, found)) == sorted(t or "" for t in texts)
    assert {d for r in rows for d in r.doc_ids} == set(range(len(texts)))


def test_sequences_take_little_room_until_they_are_in_shards(spark, scratch):
    size = lambda pattern: sum(map(os.path.getsize, glob.glob(pattern)))
    before = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tidepool/sequences-*"))
    table = documents(spark, [prose(i, 500) for i in range(400)]).repartition(2)
    training_order.write_shards(table, os.path.join(scratch, "shards"), key=1, vocabulary=training_order.vocabulary_path())
    (folder,) = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tidepool/sequences-*")) - before
    assert 0 < size(f"{folder}/part-*") < 0.5 * size(f"{scratch}/shards/shard=*/part-*")


@pytest.mark.parametrize("after", ["", "word", "\nword", "\x1c", "."])
def test_very_long_runs_of_spaces_are_encoded_like_short_ones(after):
    path = training_order.vocabulary_path()
    text = "a  b" + " " * 150_000 + after + "\n" * 120_000 + " c"
    library = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    assert np.concatenate(list(training_order.encoded(text, path))).tolist() == library.encode(text).ids
    longer = " " * 3_000_000 + after
    assert training_order.vocabulary_at(path).decode(np.concatenate(list(training_order.encoded(longer, path))).tolist()) == longer


def test_no_documents_write_no_shards(spark, scratch):
    out = os.path.join(scratch, "no-shards")
    found = training_order.write_shards(documents(spark, []), out, key=1, vocabulary=training_order.vocabulary_path())
    assert found.count() == 0 and not os.path.exists(out)
