"""Entry points of (spark, path) over the text tables in the folder path."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (
    decontamination,
    infilling,
    language_id,
    language_model,
    licences,
    personal_data,
    quality_rules,
    rule_ensemble,
    sentence_pieces,
    shards,
    simhash,
    warc,
    whitening,
)
from cartwise.llm.batches import checkpoint, read_table


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log10 probability of every document, by a recurrent model and by word counts.

    One document in five is held out of the training of both.
    """
    docs = read_table(spark, path, "documents")
    held = _fold(5) == 1
    out = language_model.score_documents(docs, learn=~held)
    return out.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document, from its text alone; one in three is held out of training."""
    docs = read_table(spark, path, "documents").select("doc_id", "text", "lang")
    held = _fold(3) == 1
    out = language_id.identify(docs.select("doc_id", "text"), language_id.fit(docs, ~held))
    return out.select("doc_id", held.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    out = decontamination.find_items(docs, read_table(spark, path, "benchmark"))
    hits = decontamination.hit_words()
    return out.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    out = simhash.near_duplicates(read_table(spark, path, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, path: str) -> DataFrame:
    """Licences that every document cites or quotes, with their likeness to the known wording."""
    found = licences.scan(read_table(spark, path, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")


def document_shards(spark: SparkSession, path: str, shards_wanted: int = 24) -> DataFrame:
    """A shard and a place in it for every document; shards are narrow in language, source and size."""
    docs = read_table(spark, path, "documents")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shards.cut(shards.curve_places(slim, ["lang", "source", "size"]), shards_wanted, ["curve_place", "size", "text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_place"
    )


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Counts of every document, whether it passes fixed limits, and whether learnt rules then keep it.

    Rules are learnt from labelled documents that pass the limits.
    """
    counted = checkpoint(quality_rules.statistics(read_table(spark, path, "documents").select("doc_id", "text")).drop("text"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    rules = quality_rules.learn(counted.where(~failed), read_table(spark, path, "labels"))
    rule = quality_rules.first_rule(rules)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"), F.when(~failed, rule).alias("rule"),
    )


def document_pieces(spark: SparkSession, path: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and as the text that these ids give back.

    model names the model file; without it, the one in the folder that TOKENIZER_DIR names.
    """
    transducers = sentence_pieces.load(model or sentence_pieces.default_model(), remembered=500_000)
    docs = sentence_pieces.encode(read_table(spark, path, "documents").select("doc_id", "text"), transducers)
    decoded = sentence_pieces.decode(docs.drop("text"), transducers)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decoded")


def page_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture index of all pages, read back from the archives that they are written to."""
    pages = read_table(spark, path, "pages")
    folder = warc.new_folder(spark)
    warc.write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return warc.capture_index(spark, folder).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "archive", "position",
    )


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Where every document holds personal data: numbers by format, and all places as kind:start:end."""
    found = personal_data.find(read_table(spark, path, "documents").select("doc_id", "text"))
    kinds = [*personal_data.FORMATS, "secret"]
    number = lambda kind: F.size(F.filter("by_format", lambda s: s["kind"] == kind))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    ordered = F.array_sort(F.transform(F.concat("by_format", "by_context"), lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", *(number(k).cast("long").alias(f"n_{k}") for k in personal_data.FORMATS),
        F.sha2(written(F.col("by_format")).cast("binary"), 256).alias("base_sha256"), written(ordered).alias("spans"),
    )


def embedding_components(spark: SparkSession, path: str, components: int = 8) -> DataFrame:
    """Every embedding along the components of greatest variance, scaled to variance one.

    Entries are taken in steps of 1/1024, as whole numbers, so that sums are exact whatever their
    order. Embeddings without a vector, or with entries that are no finite numbers, are left out.
    """
    table = read_table(spark, path, "embeddings")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = table.where(whitening.usable(F.col("embedding"))).select("vec_id", steps.alias("steps"))
    model = whitening.fit(vectors, "steps", components)
    whitened = whitening.whiten(vectors, "steps", model)
    # With the mean as a whole part and r / n, n * x - sum is n * y - r. So sums of small whole
    # numbers come first, and only three large ones are left for each vector.
    whole, rest = ([part(s, model.n) for s in model.sums] for part in (operator.floordiv, operator.mod))
    y = F.zip_with("steps", F.lit(whole).cast("array<bigint>"), lambda x, w: x - w)
    added = lambda terms: F.aggregate(terms, F.lit(0).cast("bigint"), lambda total, term: total + term).cast("decimal(38,0)")
    squares, mixed = added(F.transform(y, lambda v: v * v)), added(F.zip_with(y, F.lit(rest).cast("array<bigint>"), lambda v, r: v * r))
    n = F.lit(model.n).cast("decimal(19,0)")
    deviation = n * (n * squares - 2 * mixed) + F.lit(sum(r * r for r in rest)).cast("decimal(38,0)")
    shares = F.lit([float(v / model.total_variance) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", deviation.try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(whitening.identity_error(whitened, "whitened", model)).alias("identity_error"),
    )


def infilling_texts(spark: SparkSession, path: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    docs = infilling.rearrange(read_table(spark, path, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id", F.col("fim_tokens").alias("n"), F.col("fim_form").alias("form"), F.col("fim_prefix_chars").alias("prefix_chars"),
        F.col("fim_middle_chars").alias("middle_chars"), digest(F.col("fim_text")).alias("output_sha256"),
        digest(infilling.restore(F.col("fim_text"), F.col("fim_form"))).alias("restored_sha256"),
    )


def document_quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely every document is good, by rules learnt from labelled ones; one in three is held out of learning."""
    counted = checkpoint(quality_rules.statistics(read_table(spark, path, "documents").select("doc_id", "text")).drop("text"))
    held = _fold(3) == 1
    ensemble = rule_ensemble.learn(counted.where(~held), read_table(spark, path, "labels"))
    score = rule_ensemble.score(ensemble)
    return counted.select("doc_id", held.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
