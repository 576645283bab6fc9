"""Every operator against a plain version of itself, on small texts made up for the test."""

import collections
import hashlib
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidelog.llm import exactdedup, fingerprint, language, mixing, packing, passages, sharding, simhash, tokencount, webarchive

WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = prose(rng, 60)
    out = [prose(rng, rng.randint(1, 150)) for _ in range(60)]
    out[3] = prose(rng, 100)
    out += [prose(rng, 20) + shared + prose(rng, 20) for _ in range(6)]
    out += [out[3], out[3] + " ", out[5].replace(" ", "\n"), out[7].upper(), "ab" * 400, "ab" * 401, "x" * 300]
    return out + [None, "", "  \n", "é€😀 ́ß ▁\x1cq", prose(rng, 9000), "<|endoftext|> a", "\n".join([shared] * 3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, "own") for i, t in enumerate(texts)]
    # Columns with the names of results must not get in the way.
    schema = "doc_id long, text string, id string, size int, shard string"
    return spark.createDataFrame(rows + rows[:1] + [(None, "no id", "x", 1, None)], schema).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_difference_balances_and_spreads():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 1000, 500)
    parts = np.zeros((500, 7), dtype=np.int64)
    parts[:, 0] = sizes
    totals = np.bincount(sharding.difference(parts)[:, 0], weights=sizes, minlength=7)
    assert totals.max() - totals.min() <= 5
    assert all(sorted(r) == list(range(7)) for r in sharding.difference(rng.integers(0, 99, (20, 7))))


@pytest.mark.parametrize("per_task", [20_000, 9])
def test_groups_are_balanced_over_any_number_of_levels(spark, per_task):
    groups = spark.range(2000).select(F.col("id").alias("node"), (F.col("id") % 97 + 1).alias("bytes"))
    sums = [r[1] for r in sharding.assign_groups(groups, 8, per_task).join(groups, "node").groupBy("shard").agg(F.sum("bytes")).collect()]
    assert len(sums) == 8 and sum(sums) == groups.agg(F.sum("bytes")).first()[0]
    assert max(sums) - min(sums) <= 20


def test_shards_keep_equal_texts_and_number_rows(docs, empty):
    found = sharding.number_slots(sharding.shard_by_bytes(docs, 4), ["doc_id", "text"], 10).collect()
    assert len(found) == docs.count()
    shards = collections.defaultdict(list)
    by_text = collections.defaultdict(set)
    for r in found:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        shards[r["shard"]].append(r["slot"])
        by_text[r["text"] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.number_slots(sharding.shard_by_bytes(empty, 4), ["doc_id"]).count() == 0


def test_packing_round_trip(docs, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=512, open_sequences=4).collect()
    ids = collections.defaultdict(bytes)
    for r in sorted(pieces, key=lambda r: (r["doc_id"] or 0, r["piece"])):
        if r["doc_id"]:
            assert r["start"] == len(ids[r["doc_id"]]) // 4 and r["length"] == len(r["ids"]) // 4
            ids[r["doc_id"]] += r["ids"]
    for i, text in enumerate(texts[1:], 1):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids[i], "<u4").tolist() == want
    sequences = collections.defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack_documents(empty, path).count() == 0


def test_special_tokens_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.word_token_ids(path)
    # Made-up texts that hold a special token's name.
    for text in ("one <|endoftext|> two", "one<|endoftext|>two", "<|startoftext|>a b<|endoftext|>!", "<|endoftext|"):
        want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(words.values_of(text.split(" "))), "<u4").tolist() == want


def test_words_of_latin_letters_go_to_the_model_alone(monkeypatch):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    encoded = []

    class Watched:
        from_file = staticmethod(lambda _: Watched())

        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Watched)
    words = packing.word_token_ids.__wrapped__(path)
    letters = [c for c in map(chr, range(0x300)) if c.isalpha()]
    made = [w for c in letters for w in (c, f"th{c}re", f"{c}{c.swapcase()}n,")] + ["Été", "niño.", "GRÖSSE!!", "l'été", "e\u0301te"]
    for word in made:
        want = tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(words[word], "<u4").tolist() == want, word
    assert {",", ".", "!!", "l'été"} <= set(encoded)
    assert not {"é", "thñre", "ßSSn,", "Été", "niño.", "GRÖSSE!!"} & set(encoded)


def test_open_sequences_take_the_best_fit_and_close_the_fullest():
    bins = packing.OpenSequences(capacity=10, limit=2)
    assert [bins.place(n) for n in (6, 7, 3, 9)] == [(0, 0), (1, 0), (1, 7), (2, 0)]
    # 0 has 4 free and 2 has 1 free; a new one closes the fuller.
    assert [bins.place(n) for n in (5, 1, 4)] == [(3, 0), (0, 6), (3, 5)]


def test_token_counts_equal_the_tokenizer(docs, empty, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Equal scores of many pieces put the tie rules to the test.
    for vocabulary in (tokencount.sentencepiece_vocabulary(path), [(p, -1.0) for p, _ in tokencount.sentencepiece_vocabulary(path)]):
        known = [("<unk>", 0.0), *[(f"<0x{i:02X}>", -1e6 if len(vocabulary) < 0 else -20.0) for i in range(256)], *vocabulary]
        tokenizer = Tokenizer(models.Unigram(known, unk_id=0, byte_fallback=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
        found = rows(tokencount.count_tokens(docs, vocabulary), "n_tokens")
        assert {i: found[i] for i in range(len(texts))} == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(texts)}
    assert tokencount.count_tokens(empty, vocabulary).count() == 0


def test_languages_of_held_out_documents(spark, data_root, docs, empty):
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    filters = language.fit_language_filters(known.where("doc_id % 4 <> 2"))
    found = language.detect_language(known.where("doc_id % 4 = 2"), filters)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = rows(language.detect_language(docs, filters), "text", "lang_pred", "score")
    assert {lang for t, lang, _ in odd.values() if not any(c.isalpha() for c in t or "")} == {"und"}
    assert all(lang in filters.languages and 0 <= score <= 1 for _, lang, score in odd.values() if lang != "und")
    assert language.detect_language(empty, filters).count() == 0
    nothing = language.detect_language(docs, language.fit_language_filters(known.limit(0)))
    assert {(r["lang_pred"], r["score"]) for r in nothing.collect()} == {("und", 0.0)}


def test_short_texts_pass_the_language_stage(spark):
    made = [(1, "abcdefgh " * 9, "aa"), (2, "stuvwxyz " * 9, "bb"), (3, "A.", "bb"), (4, "12.", "bb"), (5, "stuvwxyz " * 5, "aa")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    filters = language.fit_language_filters(docs.where("doc_id < 3"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "fit_language_filters", lambda _: filters)
        found = rows(corpus_pipeline.identify_language(spark, docs, ""), "lang")
    assert found == {1: "aa", 2: "bb", 3: "bb", 5: "bb"}


def test_filters_on_the_language_read_no_text_twice(spark):
    docs = spark.createDataFrame([(1, "stuvwxyz " * 9), (2, "12.")], "doc_id long, text string")
    filters = language.LanguageFilters.build({"b": language.gram_codes("stuvwxyz " * 9)})
    found = language.detect_language(docs, filters).where("lang_pred <> 'und'")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert rows(found, "lang_pred") == {1: "b"}


def test_long_texts_are_read_in_steps(monkeypatch):
    filters = language.LanguageFilters.build({"a": language.gram_codes("abcdefgh" * 9), "b": language.gram_codes("stuvwxyz" * 9)})
    whole = filters.detect("abcdefgh" * 50 + "stuv")
    monkeypatch.setattr(language, "STEP", 7)
    assert filters.detect("abcdefgh" * 50 + "stuv") == whole


def test_fingerprints_are_sums_of_paragraphs(spark):
    def prints(*texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        return df, fingerprint.fingerprints(df)

    df, found = prints("a\nb\nc", "c\na\nb", "a\nb", "c", None, "", "x\ny\nz")
    by_id = rows(found, "fingerprint")
    assert by_id[0] == by_id[1] != by_id[2] and by_id[4] == by_id[5]
    pair = found.where("doc_id = 2").select(F.col("fingerprint").alias("p")).crossJoin(found.where("doc_id = 3").select(F.col("fingerprint").alias("q")))
    total = pair.select(fingerprint.insert(F.col("p"), F.col("q")).alias("s"), "p", "q")
    assert total.first()["s"] == by_id[0]
    assert total.select(fingerprint.delete(F.col("s"), F.col("q"))).first()[0] == by_id[2]
    near = found.alias("l").join(found.alias("r"), F.col("l.doc_id") == 0).select(
        F.col("r.doc_id").alias("doc_id"), fingerprint.likeness(fingerprint.signed(F.col("l.fingerprint")), fingerprint.signed(F.col("r.fingerprint"))).alias("near")
    )
    near = rows(near, "near")
    assert near[1] == 1.0 and 0.6 < near[2] < 1 and near[6] < 0.3


def test_an_edit_leaves_most_of_a_single_paragraph(spark):
    sentences = [f"Sentence {i} of a text in one paragraph." for i in range(20)]
    plain = " ".join(f"word{i}" for i in range(200))
    texts = [
        " ".join(sentences), " ".join(sentences[:10] + ["Something else."] + sentences[11:]), "Nothing in common. At all.",
        plain, plain[:1000] + "other" * 60, "a\n\nb", "a\nb", "a\nb\n",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprint.fingerprints(df).select("doc_id", "fingerprint", fingerprint.signed(F.col("fingerprint")).alias("s")).collect()}
    near = lambda a, b: spark.createDataFrame([(found[a]["s"], found[b]["s"])], "a array<double>, b array<double>").select(fingerprint.likeness(F.col("a"), F.col("b"))).first()[0]
    assert near(0, 1) > 0.8 and near(0, 2) < 0.3 and near(3, 4) > 0.6
    # Empty lines count, and the order of lines does not.
    assert found[5]["fingerprint"] == found[7]["fingerprint"] != found[6]["fingerprint"]


def test_texts_are_cut_after_each_sentence_and_64_characters(spark):
    # Made up to hold every mark, empty lines and long stretches without a mark.
    cases = {
        "One.Two!Three?Four;一。二！三？四；five": ["One.", "Two!", "Three?", "Four;", "一。", "二！", "三？", "四；", "five"],
        "\n\nWait?!。 \n...": ["", "", "Wait?!。", " ", "..."],
        "é" * 64 + "!" + "😀" * 65 + "；": ["é" * 64 + "!", "😀" * 64, "😀；"],
        "漢" * 130: ["漢" * 64, "漢" * 64, "漢" * 2],
        "": [""],
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    found = df.select("text", F.regexp_extract_all("text", F.lit(fingerprint.PIECE), F.lit(0)).alias("pieces")).collect()
    assert {r["text"]: r["pieces"] for r in found} == cases
    # No class of the pattern lists more than two characters beyond Latin-1, but for the one of the marks themselves.
    classes = re.findall(r"\[\^[^\[\]]*\]", fingerprint.PIECE)
    assert classes and all(sum(c > "\xff" for c in characters) <= 2 for characters in classes)


@pytest.mark.parametrize("per_block", [5_000, 7])
def test_next_document_and_edit(docs, empty, texts, monkeypatch, per_block):
    monkeypatch.setattr(fingerprint, "ROWS_PER_BLOCK", per_block)
    found = fingerprint.with_next(docs.where("doc_id > 0")).withColumn("edited", fingerprint.half_replaced(F.col("text"), F.col("next_text")))
    found = rows(found, "next_text", "edited")
    ids = list(range(len(texts) - 1, 0, -1))
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        assert found[i] == (following, own[: len(own) - half] + following[:half])
    assert fingerprint.with_next(docs).count() == docs.count()
    assert fingerprint.with_next(empty).count() == 0


def test_exact_copies(docs, empty, texts):
    found = rows(exactdedup.mark_copies(docs), "keep_id", "group_size", "kept")
    strip = str.maketrans("", "", " \t\n\x0b\x0c\r")
    groups = collections.defaultdict(list)
    for i, text in [*enumerate(texts), (0, texts[0])]:
        groups[(text or "").translate(strip)].append((-len(text or ""), i))
    for members in groups.values():
        keep = min(members)[1]
        assert all(found[i] == (keep, len(members), i == keep) for _, i in members)
    stays = exactdedup.drop_copies(docs)
    assert stays.columns == docs.columns
    assert {r["doc_id"] for r in stays.collect()} == {i for i, r in found.items() if r[2]}
    assert exactdedup.mark_copies(empty).count() == exactdedup.drop_copies(empty).count() == 0


def test_rows_repeated_whole_stay_once(spark):
    made = [(1, "a b"), (1, "a b"), (1, "ab"), (1, "other"), (2, "ab"), (None, "x"), (None, "x"), (None, "y"), (3, None), (3, None)]
    stays = exactdedup.drop_copies(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, stays))) == sorted(map(str, [(1, "a b"), (1, "other"), (None, "x"), (None, "y"), (3, None)]))


def test_near_copies_without_id_take_no_other_document_along(spark):
    rng = random.Random(3)
    text, other = prose(rng, 80), prose(rng, 80)
    docs = spark.createDataFrame([(1, text), (None, text.upper()), (None, other), (2, text + " ")], "doc_id long, text string")
    stays = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {tuple(r) for r in stays} == {(1, text), (None, other)} and len(stays) == 2


@pytest.mark.parametrize("crowd", [2_000, 1])
@pytest.mark.parametrize("keep_one", [False, True])
def test_repeated_passages(docs, empty, texts, monkeypatch, crowd, keep_one):
    monkeypatch.setattr(passages, "CROWD", crowd)
    docs = docs.where("doc_id > 0")
    found = rows(passages.remove_repeats(docs, keep_one=keep_one), "n_bytes", "kept", "removed")
    data = {i: (t or "").encode() for i, t in enumerate(texts) if i}
    counts = collections.Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    if keep_one:
        # Three rows start with this text: one stays whole, the others lose it.
        copies = [i for i, b in data.items() if b.startswith(data[3])]
        assert sorted(found[i][1].startswith(data[3]) for i in copies) == [False, False, True]
        return
    for i, b in data.items():
        spans = passages.merged([(j, j + 200) for j in range(len(b) - 199) if counts[b[j : j + 200]] > 1])
        gone = {x for s, e in spans for x in range(s, e)}
        kept = bytes(c for x, c in enumerate(b) if x not in gone)
        assert found[i][0] == len(b) and found[i][1] == kept
        assert [tuple(s) for s in found[i][2]] == spans
    assert passages.remove_repeats(empty).count() == 0


def test_masks_cover_any_two_bits():
    masks = simhash.covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_links_join_all_values_within_two_bits(spark):
    rng = random.Random(3)
    values = {0, 1, 3}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    want = {frozenset(v for v in values if find(v) == r) for r in map(find, values)}
    df = spark.createDataFrame([(simhash._signed(v),) for v in values], "fp long")
    from tidelog.llm.components import connected_components

    groups = collections.defaultdict(set)
    roots = {r["node"]: r["root"] for r in connected_components(simhash.links(df)).collect()}
    for v in values:
        groups[roots.get(simhash._signed(v), simhash._signed(v))].add(v)
    assert {frozenset(g) for g in groups.values()} == want


def test_near_duplicates(docs, empty, texts):
    def plain(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        from xxhash import xxh64_intdigest

        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = rows(simhash.near_duplicates(docs), "fp", "component_id")
    assert all(found[i][0] % (1 << 64) == plain(t) for i, t in enumerate(texts))
    words = {i: (t or "").lower().split() for i, t in enumerate(texts)}
    assert all(found[i][1] <= j for i in words for j in words if words[i] == words[j])
    assert simhash.near_duplicates(empty).count() == 0


def test_words_are_split_at_all_white_space(docs, texts):
    found = rows(docs.select("doc_id", mixing.words_of(F.col("text")).alias("words")), "words")
    # As bytes, because text splits at more than ASCII white space.
    assert all(found[i] == [w.decode() for w in (t or "").encode().split()] for i, t in enumerate(texts))
    odd = docs.sparkSession.createDataFrame([(1, " one\ntwo\t three\r\n\x0bfour\x0c")], "doc_id long, text string")
    assert odd.select(mixing.words_of(F.col("text"))).first()[0] == ["one", "two", "three", "four"]


def test_mix_meets_its_shares(spark, empty):
    rng = random.Random(2)
    kinds = {"good": WORDS, "poor": ["|", "12", "A!!"], "toxic": [*WORDS, "awful", "vile"]}
    made = [(i, k := rng.choice(["good", "good", "poor", "toxic"]), " ".join(rng.choices(kinds[k], k=40))) for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, domain string, text string")
    classifier = mixing.fit_domains(docs, docs.where("doc_id % 2 = 0").select("doc_id", "domain"))
    weights = {"good": 0.7, "poor": 0.2, "toxic": 0.1}
    mixed = mixing.mix(docs, classifier, weights).cache()
    total = {d: mixed.select(F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[i])).first()[0] for i, d in enumerate(classifier.domains)}
    assert all(abs(total[d] / sum(total.values()) - w) < 0.01 for d, w in weights.items())
    assert mixed.where("rate < 0").count() == 0
    assert mixing.repeat(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(empty, classifier, weights).count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "the"), (3, "the " * 5000)], "doc_id long, text string")
    assert mixing.mix(odd, classifier, weights).where("rate >= 0").count() == 4


def test_archives_round_trip(spark, tmp_path):
    big, html = b"\x00\xff<p>" * 400, b"<html>\r\n\r\nWARC/1.1\r\n</html>"
    pages = [("http://a/1 2", big), ("http://a/2", big), ("http://a/3", html), ("http://a/4", html), ("http://a/5", b"")]
    one = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain 14\n1 0 Own-Pages\n\n"
    two = b"filedesc://y.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 y.arc 14\n2 0 Own-Pages\n\n"
    content = one
    for i, (uri, payload) in enumerate(pages):
        block = f"HTTP/1.0 200 OK\r\nX-Page-Id: {i}\r\n\r\n".encode() + payload
        extra = " 200 - - 0 y.arc" if i > 2 else ""
        content += (two if i == 3 else b"") + f"{uri} 192.0.2.1 20010203040506 text/html{extra} {len(block)}\n".encode() + block + b"\n"
    content += b"dns:a 192.0.2.1 20010203040506 text/dns 200 - - 0 y.arc 5\nhello\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.arc").write_bytes(content)
    (tmp_path / "in" / "none.arc").write_bytes(b"")
    records = webarchive.read_arc(spark, str(tmp_path / "in"))
    webarchive.write_warc(webarchive.as_warc(records, webarchive.http_field("X-Page-Id").cast("long")), str(tmp_path / "out"))
    found = {r["uri"]: r for r in webarchive.read_warc(spark, str(tmp_path / "out")).collect()}
    assert len(found) == 6 and found["dns:a"]["record_type"] == "resource" and bytes(found["dns:a"]["payload"]) == b"hello"
    for uri, payload in pages:
        assert found[uri]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert found[uri]["date"] == "2001-02-03T04:05:06Z"
        assert uuid.UUID(found[uri]["record_id"][1:-1])
    assert found["http://a/1 2"]["record_type"] == "revisit" and bytes(found["http://a/1 2"]["payload"]) == b""
    assert found["http://a/1 2"]["refers_to"] == found["http://a/2"]["record_id"]
    assert all(bytes(found[u]["payload"]) == p and found[u]["record_type"] == "response" for u, p in pages[1:])
    with pytest.raises(ValueError):
        list(webarchive.arc_records(b"http://a 1 2 text/html x\n"))
