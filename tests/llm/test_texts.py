"""Languages, personal data, licences, tokens and packing on small made-up texts."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partflow.llm import byte_bpe, language_id, license_scan, packing, personal_data

FILES = os.environ.get("TOKENIZER_DIR", "")
LONG = "word Straße's, 12.5 \n" * 9000 + "\n" * 70_000 + "end" + " " * 70_000
ODD = [(1, "Hello, world! I'll go"), (2, None), (3, ""), (4, LONG), (5, " \t\n"), (6, "Hello, world! I'll go"), (7, "漢字 éé 👍 x")]


def test_byte_bpe_round_trip(documents):
    ranks = os.path.join(FILES, "byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(documents(ODD), ranks), ranks).collect()
    with open(ranks, "rb") as f:
        encoder = byte_bpe.encoding(f.read())
    assert len(rows) == len(ODD)
    for r in rows:
        text = dict(ODD)[r["doc_id"]] or ""
        assert bytes(r["bytes"]).decode() == text and r["ids"] == encoder.encode_ordinary(text)


def test_packing_keeps_every_token_once(documents):
    file = os.path.join(FILES, "word_bpe_49k.json")
    draw = random.Random(2)
    rows = ODD + [(100 + i, " ".join(draw.choice(["alpha", "Beta,", "gamma."]) for _ in range(draw.randrange(900)))) for i in range(60)]
    pieces = packing.pack(documents(rows), file).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(file)
    texts, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + len(ids)
        texts.setdefault(p["doc_id"], []).append((p["start"], ids))
    for i, text in rows:
        ids = [x for _, part in sorted(texts[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert max(sequences.values()) <= 4096
    padding = sum(4096 - n for n in sequences.values() if n & (n - 1))
    assert padding <= 0.02 * sum(sequences.values())


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    words = {"en": "the and of which house water".split(), "de": "der und das Häuser nicht Wasser".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=draw.randrange(3, 30))), lang) for i in range(300) for lang in [draw.choice(["en", "de"])]]
    rows += [(900, None, "en"), (901, "123 !?", None), (902, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = language_id.fit(docs.where("doc_id % 3 <> 0"))
    found = language_id.predict(docs, model).where("doc_id % 3 = 0 or doc_id >= 900").collect()
    known = [r for r in found if r["doc_id"] < 900]
    assert np.mean([r["lang"] == r["lang_pred"] for r in known]) > 0.97
    assert all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in found if r["doc_id"] >= 900)
    nothing = language_id.fit(docs.where("false"))
    assert language_id.predict(docs, nothing).where("lang_pred <> 'und'").isEmpty()


def test_personal_data_spans(documents):
    # made-up contact data for the test
    rows = [(1, "mail a.b@c.org, a.b@c.org or +1 (555) 010-2345 and 10.0.0.256 10.0.0.25"), (2, None), (3, ""),
            (4, "card 4111 1111 1111 1111 not 4111 1111 1111 1112"), (5, "@" * 50_000 + "9" * 50_000)]
    docs = documents(rows)
    field = personal_data.fit_field(docs)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["by_pattern"]]
             for r in personal_data.personal_data(docs, field).collect()}
    assert found[1] == [("email", 5, 14), ("email", 16, 25), ("ip", 62, 71), ("phone", 29, 46)]
    assert found[2] == found[3] == found[5] == []
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1].startswith("mail <email>, <email> or <phone> and") and masked[2] is None


def test_repeated_mentions_are_found(documents):
    # made-up numbers and names for the test
    texts = {
        1: "call +1 (555) 010-2345 today. Later: 010-2345, not 777 1234. Or 555 010 2345! " + "on 12 010.2345 " * 8,
        2: "card 4111 1111 1111 1111 ok; then 4111.1111.1111.1111. Year 1111 " + "or 1111 1111 1111, " * 8,
        3: "mail jo.smith84@ex.org, then jo.smith84 and a1@b.org on paper a1",
        4: "1 2 3 " * 20_000,
    }
    field = personal_data.fit_field(documents([*texts.items(), (5, None), (6, "item 7 and 8")]))
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"] if not s["by_pattern"]]
             for r in personal_data.personal_data(documents(texts.items()), field).collect()}
    assert found == {
        1: [("phone", "010-2345"), ("phone", "555 010 2345"), *[("phone", "010.2345")] * 8],
        2: [("card", "4111.1111.1111.1111"), *[("card", "1111 1111 1111")] * 8],
        3: [("email", "jo.smith84")],
        4: [],
    }


def test_messages_give_exact_probabilities():
    # without loops belief propagation is exact; with them it stays close
    text = "a1 b22 a1 c333 b22 a1"
    mentions = personal_data.mentions_of(text, [("email", 0, 2)])
    draw = np.random.default_rng(4)
    for near, room in ((0.0, 1e-3), (0.4, 0.05)):
        field = personal_data.Field(np.log(draw.dirichlet(np.ones(5), personal_data.SHAPES)), near, 2.5)
        unary, edges, equal = field.potentials(mentions)
        exact = np.zeros_like(unary)
        for labels in itertools.product(range(5), repeat=len(unary)):
            weight = np.prod(unary[range(len(unary)), labels]) * np.prod([e for (a, b), e in zip(edges, equal) if labels[a] == labels[b]])
            exact[range(len(unary)), labels] += weight
        exact /= exact.sum(1, keepdims=True)
        assert len(mentions.alike) == 3 and np.abs(field.marginals(mentions) - exact).max() < room


def test_word_ids_for_every_letter_before_a_mark():
    with open(os.path.join(FILES, "word_bpe_49k.json"), encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    letters = [chr(i) for i in [*range(0x3100), *range(0xA000, 0xAC80), *range(0xF900, 0xFFF0)] if chr(i).isalpha()]
    texts = [f"Ta{letter}{mark} x{letter}{letter}{mark}{mark} {letter}'s" for letter, mark in zip(letters, itertools.cycle(".,;:!?|"))]
    texts += ["TARİHİ. M. İ. Kaya", "a\u0301. e.\u0301", "<|endoftext|>. x"]
    want = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    got = words.texts(pa.array(texts))
    assert [t for t, ids, e in zip(texts, got, want, strict=True) if ids.tolist() != e.ids] == []


def test_license_notices(documents):
    notice = license_scan.NOTICES["GPL-3.0"]
    rows = [(1, f"a b. {notice} c d. Released under the MIT License."), (2, "licensed under the sun, version 2"), (3, None), (4, ""),
            (5, "This work is hereby licensed under the GNU General Public License version 3")]
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in license_scan.scan_licenses(documents(rows), license_scan.NOTICES).collect()}
    assert found == {1: ["GPL-3.0", "MIT"], 2: [], 3: [], 4: [], 5: ["GPL-3.0"]}
    assert license_scan.align("x a b c y".split(), "a b c".split()) == [(1, 0), (2, 1), (3, 2)]


def test_licenses_by_name_version_and_full_text(documents):
    templates = license_scan.license_templates()
    named = {
        "Licensed under the MIT License": ["MIT"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "released under the terms of the GNU LGPL v2.1": ["LGPL-2.1"],
        "distributed under the GNU Affero General Public License v3.0": ["AGPL-3.0"],
        "Licensed under MIT or the Apache License, Version 2.0": ["MIT", "Apache-2.0"],
        "licensed under MPL-2.0, not sold": ["MPL-2.0"],
    } | {f"before it {texts[-1]} after it": [name] for name, texts in templates.items() if len(texts[-1]) > 600}
    rows = list(enumerate(named))
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in license_scan.scan_licenses(documents(rows), templates).collect()}
    assert {text: found[i] for i, text in rows} == named
    assert sum(len(text) > 600 for text in named) >= 17
