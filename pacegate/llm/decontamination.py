"""Detect benchmark contamination in a corpus using a positional inverted index.

The index records every position of every term. A phrase lookup starts from its rarest term, whose
short postings list gives the candidate start positions. Candidates are then verified against the
postings of the other terms, offset by their position in the phrase. Only DataFrame functions are
used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from pacegate.llm.expressions import (
    TERM_PATTERN,
    ascii_lower,
    let,
    map_windows,
    extract_words,
)
from pacegate.llm.rows import bitmap_filter, select_texts
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.files import temporary_folder
from pacegate.storage.tables import stored

# Position bucket size. Postings are joined on document, term and position bucket, so neither a
# frequent term nor a long, repetitive document skews the join.
STRETCH = 32


def _tokenize(text: Column) -> Column:
    return extract_words(ascii_lower(text), TERM_PATTERN)


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index, with one (term, doc_id, position) row per word.

    A document with no words gets one row with a null term. The index keeps the partitioning of the
    documents, so no shuffle is needed. Postings are clustered by term within each partition;
    sorting by the term's hash lets Spark use a radix sort. The index can be written once and reused
    for any number of benchmarks.
    """
    postings = select_texts(docs).select(
        "doc_id", posexplode_outer(_tokenize(col("text"))).alias("position", "term")
    )
    return postings.select("term", "doc_id", "position").sortWithinPartitions(
        F.hash("term")
    )


def extract_item_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (item_id, phrase) rows for all n-grams of ``window`` words.

    An item shorter than the window yields a single phrase.
    """

    def build_phrases(words: Column) -> Column:
        full_phrase = array(concat_ws(" ", words))
        ngrams = map_windows(words, window, lambda phrase, _: phrase)
        return when(size(words).between(1, window - 1), full_phrase).otherwise(ngrams)

    words = _tokenize(coalesce("text", lit("")))
    return benchmark.select(
        "item_id", explode(let(words, build_phrases)).alias("phrase")
    ).distinct()


def _rank_terms_by_rarity(
    index: DataFrame, phrases: DataFrame, temp_dir: str
) -> DataFrame:
    """Return each phrase's terms with their offset, frequency and rarity rank (1 is the rarest)."""
    words = split("phrase", " ")
    terms = phrases.select(
        "phrase_id",
        size(words).alias("n_terms"),
        posexplode(words).alias("place", "term"),
    )
    term_counts = (
        bitmap_filter(index, terms, "term")
        .groupBy("term")
        .agg(count("*").alias("frequency"))
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("frequency"), "place"
    )
    terms_with_counts = broadcast_or_salted_lookup(
        terms, stored(term_counts, temp_dir), ["term"]
    )
    return terms_with_counts.withColumn("rarity", row_number().over(rarity_window))


def _find_candidate_matches(index: DataFrame, rarest_terms: DataFrame) -> DataFrame:
    """Return a (phrase_id, doc_id, start) candidate per occurrence of a phrase's rarest term."""
    term_lookup = rarest_terms.select("term", "frequency", "phrase_id", "place")
    occurrences = broadcast_or_salted_lookup(
        bitmap_filter(index, rarest_terms, "term"),
        term_lookup,
        ["term"],
        "inner",
        "frequency",
    )
    return occurrences.select(
        "phrase_id", "doc_id", (col("position") - col("place")).alias("start")
    )


def _intersect_postings(
    postings: DataFrame, candidates: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Join candidates to postings of their ``terms`` within ``slop`` of the expected position."""
    expected_pos = col("start") + col("place")
    first_bucket = floor((expected_pos - slop) / STRETCH)
    last_bucket = floor((expected_pos + slop) / STRETCH)
    terms_by_phrase = terms.groupBy("phrase_id", "n_terms").agg(
        collect_list(struct("term", "place")).alias("terms")
    )
    candidate_terms = (
        broadcast_or_salted_lookup(candidates, terms_by_phrase, ["phrase_id"], "inner")
        .select("phrase_id", "n_terms", "doc_id", "start", inline("terms"))
        .withColumn("stretch", explode(sequence(first_bucket, last_bucket)))
    )
    bucketed_postings = postings.withColumn("stretch", floor(col("position") / STRETCH))
    return (
        candidate_terms.join(bucketed_postings, ["doc_id", "term", "stretch"])
        .withColumn("shift", F.abs(col("position") - expected_pos))
        .filter(col("shift") <= slop)
    )


def find_phrase_matches(
    index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all occurrences of each ``phrase`` (space-separated terms) in a materialized index.

    In a proximity match, each term is within ``slop`` of the position implied by the rarest term.
    Returns phrase, doc_id, the ``start`` implied by the rarest term, the ``first`` and ``last``
    matched positions, and whether the match is ``exact``.
    """
    with temporary_folder(index.sparkSession) as temp_dir:
        distinct_phrases = phrases.select("phrase").distinct()
        phrases_with_ids = stored(
            distinct_phrases.withColumn("phrase_id", monotonically_increasing_id()),
            temp_dir,
        )
        terms = stored(
            _rank_terms_by_rarity(index, phrases_with_ids, temp_dir), temp_dir
        )
        candidate_keys = ["phrase_id", "doc_id", "start"]
        rarity = col("rarity")

        candidates = _find_candidate_matches(index, terms.filter(rarity == 1))
        second_rarest = terms.filter(rarity == least(lit(2), "n_terms"))
        second_term_matches = _intersect_postings(
            bitmap_filter(index, second_rarest, "term"), candidates, second_rarest, slop
        )
        pruned_candidates = stored(
            second_term_matches.select(*candidate_keys).distinct(), temp_dir
        )

        # The long postings lists of common terms are only needed for documents left after pruning.
        postings = bitmap_filter(
            bitmap_filter(index, pruned_candidates, "doc_id"), terms, "term"
        )
        term_matches = _intersect_postings(postings, pruned_candidates, terms, slop)
        nearest_matches = term_matches.groupBy(*candidate_keys, "n_terms", "place").agg(
            F.min(struct("shift", "position")).alias("at")
        )
        matches = nearest_matches.groupBy(*candidate_keys, "n_terms").agg(
            size(collect_set("at.position")).alias("n_found"),
            F.min("at.position").alias("first"),
            F.max("at.position").alias("last"),
            (F.max("at.shift") == 0).alias("exact"),
        )
        complete_matches = stored(
            matches.filter(col("n_found") == col("n_terms")), temp_dir
        )
        phrase_matches = broadcast_or_salted_lookup(
            complete_matches, phrases_with_ids, ["phrase_id"], "inner"
        )
        return stored(
            phrase_matches.select("phrase", "doc_id", "start", "first", "last", "exact")
        )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark of (item_id, text) rows.

    Matching ignores ASCII punctuation and ASCII case. Returns doc_id, ``n_words``, the sorted
    positions of the words covered by an exact n-gram match (``hits``), the ``item_ids`` of those
    n-grams, and ``n_near``, the number of matches that are within ``slop`` but not exact.

    Null and empty texts in either input have no words. An item with a null id contributes hits but
    is omitted from ``item_ids``, and rows that share an item id count as one item. Long texts are
    not truncated, duplicate doc ids are handled as in ``deduplicate_by_id``, and other columns are
    ignored. An empty corpus yields an empty result.
    """
    item_phrases = stored(extract_item_phrases(benchmark, window))
    with temporary_folder(docs.sparkSession) as temp_dir:
        index = stored(build_postings(docs), temp_dir)
        doc_lengths = stored(
            index.groupBy("doc_id").agg(count("position").alias("n_words"))
        )
        matches = find_phrase_matches(index, item_phrases, slop)

    exact_spans = collect_set(when(col("exact"), sequence("first", "last")))
    hits_by_doc = matches.groupBy("doc_id").agg(
        sort_array(array_distinct(flatten(exact_spans))).alias("hits"),
        count_if(~col("exact")).alias("n_near"),
    )
    exact_matches = matches.filter("exact").select("doc_id", "phrase").distinct()
    items_by_doc = (
        broadcast_or_salted_lookup(exact_matches, item_phrases, ["phrase"], "inner")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return doc_lengths.join(
        hits_by_doc.join(items_by_doc, "doc_id", "left"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("hits", array()).alias("hits"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("n_near", lit(0)).alias("n_near"),
    )
