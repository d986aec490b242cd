"""Links, passages, tokens, packing, leaks, licences and personal data against plain statements.

All documents are made up for the test.
"""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from plain_text import WORD
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tvpulse.llm import decontamination, license_scan, packing, passages, personal_data, shingle_join, token_counts
from tvpulse.llm.columns import settle
from tvpulse.llm.vocabulary import UnitTable

ODD = [None, "", " \n", "one", "One", "a b c", "a b c d e f g", "word " * 3000, "<|endoftext|> <s> ▁ ▁x  y ", "it's 4.5% of É"]


def table(spark, texts, start=0):
    rows = [(start + i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, size long")


def words(rng, count):
    return [rng.choice("abcdefghijklmnop") + str(rng.randrange(500)) for _ in range(count)]


def near_copies(rng, count, length, most):
    """One text with up to ``most`` words replaced in each copy."""
    first = words(rng, length)
    for _ in range(count):
        copy = list(first)
        for i in rng.sample(range(length), rng.randrange(most)):
            copy[i] = rng.choice("xyz") + str(rng.randrange(10**6))
        yield " ".join(copy)


def components(texts, width, percent):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


def test_links_are_exact(spark):
    rng = random.Random(5)
    texts = [*ODD, *near_copies(rng, 150, 200, 12), *near_copies(rng, 60, 60, 5), *(" ".join(words(rng, 40)) for _ in range(40))]
    boilerplate = " ".join(words(rng, 60))
    texts += [f"{boilerplate} {' '.join(words(rng, rng.randrange(1, 25)))}" for _ in range(80)]
    rows = shingle_join.link_documents(table(spark, texts), width=4, similarity=0.85).collect()
    want = components(texts, 4, 85)
    assert sorted(tuple(r) for r in rows) == want
    assert 20 < len({c for _, _, c in want}) < len(texts) - 100


def test_only_shared_shingles_travel(spark):
    rng = random.Random(7)
    own = [[rng.randrange(-(2**63), 2**63) for _ in range(50)] for _ in range(200)]
    both = [rng.randrange(-(2**63), 2**63) for _ in range(30)]
    rows = [(i, 90, first + [both[i % 30], both[(i + 1) % 30]]) for i, first in enumerate(own)] + [(200, 0, [])]
    drawn = spark.createDataFrame(rows, "id long, size long, first array<long>").repartition(3)
    members = [tuple(r) for r in shingle_join.shared_members(drawn).collect()]
    wanted = {(region, i, size) for i, size, first in rows for region in first if region in both}
    assert wanted <= set(members) and len(members) < len(wanted) + 20


def test_links_of_empty_table(spark):
    assert shingle_join.link_documents(table(spark, [])).count() == 0


def test_repeated_passages(spark):
    rng = random.Random(6)
    passage = words(rng, 60)
    edited = [*passage[:30], "changed", *passage[31:]]
    own = lambda: " ".join(words(rng, 50))
    texts = [f"{own()}\n{' '.join(passage)}\n{own()}", f"{' '.join(edited)}\n{own()}", own(), None, "", f"short line\n{own()}", "short line"]
    rows = {(r.doc_id, r.line, r.remove) for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert rows == {(0, 1, False), (1, 0, True)}


def test_passages_repeat_anywhere_in_a_text(spark):
    rng = random.Random(12)
    passage = words(rng, 50)
    own = lambda n: " ".join(words(rng, n))
    broken = "\n".join(" ".join(passage[i : i + 10]) for i in range(0, 50, 10))
    texts = [f"{own(20)}\n{own(40)} {' '.join(passage)} {own(40)}", f"{own(7)} {broken} {own(3)}", f"{own(90)} {' '.join(passage[1:])} {own(9)}", "word " * 300]
    rows = passages.repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.word, r.n_words, r.remove) for r in rows if r.doc_id < 3} == {(0, 1, 60, 50, False), (1, 0, 7, 50, True)}
    assert len({r.cluster_id for r in rows if r.doc_id < 3}) == 1
    assert {(r.word, r.n_words) for r in rows if r.doc_id == 3 and r.remove} == {(50, 250)}


def test_settled_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    counts = settle(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    end = time.monotonic() + 5
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 7


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, odd):
    path = tokenizer("piece_bpe_32k.model")
    docs = table(spark, ODD).select("doc_id", "text").union(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").limit(300))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = docs.collect()
    want = sorted((d, len((t or "").encode()), len(library.encode(t or ""))) for d, t in texts)
    assert sorted(tuple(r) for r in token_counts.count_tokens(docs, path).collect()) == want


@pytest.mark.parametrize("chunk", [1, 3, 8, 1000])
def test_chunks_compose(chunk):
    import numpy as np

    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        machine = token_counts.Transducer(file.read())
    for text in [t for t in ODD[:-3] if t] + ODD[-2:]:
        short = text[:60]
        assert machine.count_long(np.frombuffer(short.encode(), np.uint8), chunk) == len(machine.library.encode(short))


def test_packing_round_trip(spark, small):
    path = tokenizer("word_bpe_49k.json")
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(table(spark, ODD, 10**6).select("doc_id", "text"))
    packed = packing.pack(docs, path, with_ids=True).cache()
    pieces, placed = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) == r.ids_crc32
        pieces[r.doc_id].append((r.start, r.ids))
        placed[r.sequence_id].append((r.offset, r.length))
    library = Tokenizer.from_file(path)
    for key, text in docs.collect():
        assert sum((ids for _, ids in sorted(pieces[key])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in placed.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    tokens = sum(n for parts in placed.values() for _, n in parts)
    assert tokens / (2048 * len(placed)) > 0.95
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == tokens


def test_leaks_within_the_error_budget(spark):
    rng = random.Random(7)
    item = " ".join(words(rng, 60))
    edited = list(item)
    for i in rng.sample(range(len(edited)), 8):
        edited[i] = "#"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    texts = [f"before {item.upper()}  after", f"x {''.join(edited)} y", " ".join(words(rng, 90)), item[: len(item) // 2], None, ""]
    found = {tuple(r) for r in decontamination.find_items(table(spark, texts), benchmark).collect()}
    assert {(d, i) for d, i, _ in found} == {(0, 1), (1, 1)}
    assert max(e for _, _, e in found) == 8
    kept = decontamination.remove_contaminated(table(spark, texts), benchmark)
    assert (sorted(r.doc_id for r in kept.collect()), kept.columns) == ([2, 3, 4, 5], ["doc_id", "text", "id", "size"])


@pytest.mark.parametrize("length", [23, 24, 36, 95, 190, 193, 380, 700])
def test_error_budget_is_an_even_share_of_the_item(length):
    rng = random.Random(length)
    budget = length // 12 - 1
    for _ in range(40):
        item = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(length))
        finder = decontamination.ItemFinder(((1, item),))
        for errors in {0, budget // 2, budget}:
            edited = list(item)
            for i in rng.sample(range(1, length - 1), errors):
                edited[i] = rng.choice(["#", "", edited[i] + "#"])
            assert finder.find(f"before {''.join(edited)} after").get(1, length) <= errors
        assert not finder.find("".join("#" if i % 11 == 5 else c for i, c in enumerate(item)))


def test_distance_equals_dynamic_programming():
    rng = random.Random(8)
    for _ in range(500):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (10, 30))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, x in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != x)))
            row = new
        assert decontamination.best_distance(pattern, text) == min(row)


def test_every_notice_is_found_anywhere(spark):
    rng = random.Random(9)
    names = sorted(license_scan.NOTICES)
    texts = [" ".join([*words(rng, rng.randrange(60)), license_scan.NOTICES[n], *words(rng, 20)]) for n in names for _ in range(8)]
    rows = license_scan.find_notices(table(spark, [*texts, *ODD, " ".join(words(rng, 500))])).collect()
    assert Counter((r.doc_id, r.license) for r in rows) == Counter((i, names[i // 8]) for i in range(len(texts)))


def test_usual_licences_are_found_in_other_wordings(spark):
    fsf = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    wordings = {
        "Licensed under the MIT License": {"MIT"},
        "// SPDX-License-Identifier: ISC": {"ISC"},
        "Text is available under CC BY 4.0.": {"CC-BY-4.0"},
        "photos under the Creative Commons Attribution-ShareAlike 3.0 licence": {"CC-BY-SA-3.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License.": {"GPL"},
        "it comes under the GNU GPL v3": {"GPL-3.0"},
        "// SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0"},
        "see the terms of the Eclipse Public License 2.0": {"EPL-2.0"},
        "dedicated to all under CC0": {"CC0-1.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        fsf.format("General Public License", "3"): {"GPL-3.0"},
        fsf.format("General Public License", "2"): {"GPL-2.0"},
        fsf.format("Lesser General Public License", "2.1"): {"LGPL-2.1"},
        fsf.format("Affero General Public License", "3"): {"AGPL-3.0"},
        "He studied under MIT professors and later wrote about the public": set(),
    }
    found = defaultdict(set)
    for r in license_scan.find_notices(table(spark, [f"some words {w} and more words" for w in wordings])).collect():
        found[r.doc_id].add(r.license)
    assert [found[i] for i in range(len(wordings))] == list(wordings.values())


def test_whole_licence_texts_are_told_apart(spark):
    whole = {f.stem: f.read_text() for f in (Path(license_scan.__file__).parent / "license_texts").iterdir()}
    rng = random.Random(13)
    found = defaultdict(set)
    for r in license_scan.find_notices(table(spark, [" ".join([*words(rng, 700), t, *words(rng, 50)]) for t in whole.values()])).collect():
        found[r.doc_id].add(r.license)
    for i, name in enumerate(whole):
        assert name in found[i]
        assert not {n for n in found[i] if n != name and n.rsplit("-", 1)[0] == name.rsplit("-", 1)[0]}, name


def test_personal_data_and_revealing_terms(spark):
    rng = random.Random(10)
    plain = lambda n: " ".join(rng.choice(["river", "stone", "window", "garden", "winter"]) for _ in range(n))
    texts = [f"{plain(9)} Quimbleton {plain(rng.randrange(1, 4))} quim@mail.example.com {plain(9)}" for _ in range(8)]
    texts += [plain(30) for _ in range(60)]
    texts += ["Mr Quimbleton called +1 (555) 555-0100", "card 4111 1111 1111 1111 at 10.0.0.1", "1" * 50_000, None]
    clean = {r.doc_id: r.text for r in personal_data.redact(table(spark, texts)).collect()}
    assert clean[68] == "Mr [TERM] called [PHONE]"
    assert clean[69] == "card [CARD] at [IP]"
    assert "[EMAIL]" in clean[0] and "Quimbleton" not in clean[0] and "river" in " ".join(clean[i] for i in range(8))
    assert [clean[i] for i in range(8, 68)] == texts[8:68] and clean[70] == texts[70] and clean[71] is None


def test_terms_far_from_the_entity_reveal_it(spark):
    rng = random.Random(11)
    plain = lambda n: " ".join(rng.choice(["river", "stone", "window", "garden", "winter"]) for _ in range(n))
    texts = [f"Kim writes\n{plain(60)}\nContact the example press office: kim@mail.example.com" for _ in range(8)]  # made up for the test
    texts += [f"{plain(30)} writes contact the example press office" for _ in range(60)]
    texts += ["Ask Kim", *["once Lee wrote to lee@mail.example.com"] * 8]
    clean = [r.text for r in sorted(personal_data.redact(table(spark, texts)).collect(), key=lambda r: r.doc_id)]
    assert clean[0] == texts[0].replace("Kim", "[TERM]").replace("kim@mail.example.com", "[EMAIL]")
    assert clean[8:69] == [*texts[8:68], "Ask [TERM]"]
    assert clean[69] == "once Lee wrote to [EMAIL]"  # copies of one text


def test_vocabulary_encodes_each_unit_once_in_little_memory():
    asked = []

    def encode(units):
        asked.extend(units)
        return [[int(u), 7] for u in units]

    table = UnitTable(encode)
    for start in (0, 20_000, 10_000, 0):
        units = [str(n).zfill(8) for n in range(start, start + 30_000)]
        data = np.frombuffer("".join(units).encode(), np.uint8)
        at = np.arange(len(units)) * 8
        found = table.concatenated(table.lookup(data, at, at + 8)).reshape(-1, 2)
        assert (found[:, 0] == np.arange(start, start + 30_000)).all() and (found[:, 1] == 7).all()
    assert len(asked) == len(set(asked)) == 50_000
    assert table.keys.nbytes + table.slots.nbytes == 12 * 50_000
