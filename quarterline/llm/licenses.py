"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Every sentence, line and paragraph, as well as the whole file, is treated as a passage, so a notice
is found at any position. Passages are compared with the templates by cosine similarity of sparse
TF-IDF vectors, with document frequencies computed over all files.

Tasks receive only the weights of the template terms. These give a passage's dot product with each
template and, since every IDF is at least 1, an upper bound on its cosine similarity. The few
passages that pass this filter get the weights of their out-of-vocabulary (OOV) terms from a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    inline,
    lit,
    log,
    max_by,
    regexp_replace,
    sequence,
    split,
    sqrt,
    struct,
    when,
)

from quarterline.llm.arrays import Ragged, batch_by_size, slices
from quarterline.llm.corpus import deduplicate_by_id
from quarterline.llm.license_templates import (
    TITLE_MATCHED_LICENSES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from quarterline.llm.steps import keeps_only_result, materialise
from quarterline.llm.words import Words, split_words
from quarterline.operators.joins import lookup_join

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)(-[^/]*|\.(txt|md|rst|lesser))?$"
)

# Round similarities so that floating-point summation order does not affect tie-breaking.
_DECIMAL_PLACES = 9
# A passage, its closest template, the squared norm of its template terms, and its OOV terms.
_CANDIDATE_SCHEMA = (
    "doc_id long, passage long, license string, product double, squares double, "
    "others array<struct<term:string,tf:double>>, is_whole boolean"
)


def _extract_terms(passages: Ragged) -> Words:
    """Tokenise passages into alphanumeric runs, ignoring comment markers and punctuation."""
    translation_table = bytes(
        b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
    )
    cleaned = np.frombuffer(
        passages.values.tobytes().translate(translation_table), np.uint8
    )
    return split_words(Ragged(cleaned, passages.offsets).to_binary().view(pa.string()))


def _split_passages(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Return each text's words and the word offsets of sentences, lines, paragraphs and texts."""
    content, text_offsets = Ragged.of_binary(texts)
    line_offsets = np.union1d(text_offsets, np.flatnonzero(content == ord("\n")) + 1)
    period_ends = np.flatnonzero(content[:-1] == ord(".")) + 1
    boundaries = np.union1d(line_offsets, period_ends[content[period_ends] == ord(" ")])
    (codes, sentences), vocabulary = _extract_terms(Ragged(content, boundaries))
    lines, documents = (
        sentences[np.searchsorted(boundaries, offsets)]
        for offsets in (line_offsets, text_offsets)
    )
    paragraphs = np.union1d(documents, lines[1:][np.diff(lines) == 0])
    levels = [
        np.unique(offsets) for offsets in (sentences, lines, paragraphs, documents)
    ]
    return Words(Ragged(codes, documents), vocabulary), levels


def _compute_idf(files: DataFrame, n_files: int) -> DataFrame:
    """Compute the smoothed `idf` of every `term`, pre-aggregating counts before the shuffle."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _extract_terms(Ragged.of_binary(batch["text"]))
            doc_freqs = np.bincount(words.counted()[1], minlength=len(words.vocabulary))
            yield pa.record_batch({"term": words.vocabulary, "n": doc_freqs})

    partial_counts = files.select("text").mapInArrow(
        count_doc_freqs, "term string, n long"
    )
    return partial_counts.groupBy("term").agg(
        (1 + log((1 + n_files) / (1 + F.sum("n")))).alias("idf")
    )


@dataclass(frozen=True)
class _Matcher:
    """Matches passages against a term-by-template TF-IDF matrix with L2-normalised columns.

    An extra last row represents all OOV terms and uses the minimum possible IDF.
    """

    license_ids: pa.Array
    vocabulary: pa.Array
    idf: np.ndarray
    templates: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        term_idfs: DataFrame,
        n_files: int,
        templates: Sequence[tuple[str, str]],
        threshold: float,
    ) -> "_Matcher":
        license_ids, template_texts = map(pa.array, zip(*sorted(templates)))
        words = _extract_terms(Ragged.of_binary(template_texts))
        template_terms = words.vocabulary.to_pylist()
        default_idf = 1 + np.log(1 + n_files)
        idf_by_term = dict(term_idfs.filter(col("term").isin(template_terms)).collect())
        idf = np.array(
            [*(idf_by_term.get(term, default_idf) for term in template_terms), 1]
        )
        template_idx, term_idx, term_counts = words.counted()
        weights = np.zeros((len(idf), len(template_texts)))
        weights[term_idx, template_idx] = (1 + np.log(term_counts)) * idf[term_idx]
        weights /= np.maximum(np.linalg.norm(weights, axis=0), 1)
        return cls(
            license_ids,
            words.vocabulary,
            idf,
            weights,
            threshold - 10**-_DECIMAL_PLACES,
        )

    def _hopeful(
        self, passages: Words, term_to_row: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield passages whose cosine upper bound meets the threshold. All must be non-empty."""
        passage_idx, term_idx, term_counts = passages.counted()
        tf = 1 + np.log(term_counts)
        row_idx = term_to_row[term_idx]
        weights = tf * self.idf[row_idx]
        is_oov = row_idx == len(self.vocabulary)
        required_products = self.threshold * np.sqrt(
            np.bincount(passage_idx, weights**2)
        )
        upper_bounds = np.bincount(
            passage_idx, weights * self.templates.max(axis=1)[row_idx]
        )
        candidate_idx = np.flatnonzero(upper_bounds >= required_products)
        entries = Ragged.of_lengths(term_idx, np.bincount(passage_idx))
        vocab_entries, oov_entries = (
            Ragged.of_lengths(np.flatnonzero(mask), entries.sums(mask))
            for mask in (~is_oov, is_oov)
        )
        has_term = self.templates > 0
        min_shared_terms = np.minimum(has_term.sum(axis=0), 2)
        for batch in batch_by_size(vocab_entries.lengths[candidate_idx], 1 << 14):
            (entry_idx, offsets), oov = vocab_entries.take(
                candidate_idx[batch]
            ), oov_entries.take(candidate_idx[batch])
            dot_products = np.add.reduceat(
                self.templates[row_idx[entry_idx]] * weights[entry_idx, None],
                offsets[:-1],
            )
            # A single shared term, however rare, is not enough to identify a licence.
            dot_products *= (
                np.add.reduceat(has_term[row_idx[entry_idx]], offsets[:-1], dtype=int)
                >= min_shared_terms
            )
            fields = [passages.vocabulary.take(term_idx[oov.values]), tf[oov.values]]
            oov_terms = pa.StructArray.from_arrays(fields, ["term", "tf"])
            columns = {
                "start": passages.codes.offsets[candidate_idx[batch]],
                "license": self.license_ids.take(dot_products.argmax(axis=1)),
                "product": dot_products.max(axis=1),
                "squares": np.add.reduceat(weights[entry_idx] ** 2, offsets[:-1]),
                "others": Ragged(oov_terms, oov.offsets).to_list(),
            }
            yield pa.record_batch(columns).filter(
                columns["product"] >= required_products[candidate_idx[batch]]
            )

    def candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate passages, with per-file ids derived from their start offset and level."""
        for batch in slices(batches):
            ((codes, doc_offsets), vocabulary), levels = _split_passages(batch["text"])
            term_to_row = pc.index_in(vocabulary, self.vocabulary).fill_null(
                len(self.vocabulary)
            )
            for level, offsets in enumerate(levels):
                passages = Words(Ragged(codes, offsets), vocabulary)
                for candidate_batch in self._hopeful(passages, term_to_row.to_numpy()):
                    starts = candidate_batch["start"].to_numpy()
                    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
                    passage_ids = pa.array(
                        (starts - doc_offsets[doc_idx]) * len(levels) + level
                    )
                    is_whole_file = pa.array(
                        np.full(len(starts), level == len(levels) - 1)
                    )
                    output_batch = candidate_batch.set_column(0, "passage", passage_ids)
                    output_batch = output_batch.append_column("is_whole", is_whole_file)
                    yield output_batch.add_column(
                        0, "doc_id", batch["doc_id"].take(doc_idx)
                    )


def _match_file_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the `license` and `similarity` of the best passage in each file that has a match."""
    n_files = files.count()
    term_idfs = materialise(_compute_idf(files, n_files))
    matcher = _Matcher.fit(term_idfs, n_files, templates, threshold)
    candidates = materialise(
        files.select("doc_id", "text").mapInArrow(matcher.candidates, _CANDIDATE_SCHEMA)
    )

    passage_columns = ["doc_id", "passage", "license", "product", "is_whole"]
    oov_terms = candidates.select(*passage_columns, inline("others"))
    oov_with_idf = lookup_join(oov_terms, term_idfs, ["term"], ["doc_id", "passage"])
    oov_squares = oov_with_idf.select(
        *passage_columns, ((col("tf") * col("idf")) ** 2).alias("squares")
    )
    cosine = F.round(col("product") / sqrt(F.sum("squares")), _DECIMAL_PLACES)
    rank = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        -col("similarity"),
        "license",
        "similarity",
    )
    closest_match = F.min(rank)
    whole_file_match = F.min(
        when(col("is_whole") & (col("license") != ALL_RIGHTS_RESERVED), rank)
    )
    licenses_differ = closest_match["license"] != whole_file_match["license"]
    title_match = when(
        licenses_differ & closest_match["license"].isin(*TITLE_MATCHED_LICENSES),
        closest_match,
    )
    return (
        oov_squares.unionByName(candidates.drop("others"))
        .groupBy(*passage_columns)
        .agg(cosine.alias("similarity"))
        .filter(col("similarity") >= threshold)
        .groupBy("doc_id")
        .agg(coalesce(title_match, whole_file_match, closest_match).alias("best"))
        .select("doc_id", "best.license", "best.similarity")
    )


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Return each directory's `inherited` match from the nearest licence file in or above it."""
    priority = struct(
        col("own.license") != ALL_RIGHTS_RESERVED, "own.similarity", -col("doc_id")
    )
    declared_licenses = (
        files.filter(col("path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(col("directory").alias("ancestor"))
        .agg(max_by("own", priority).alias("inherited"))
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    return (
        lookup_join(
            ancestors, materialise(declared_licenses), ["ancestor"], ["directory"]
        )
        .groupBy("directory")
        .agg(max_by("inherited", "depth").alias("inherited"))
    )


@keeps_only_result
def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Detect the `license` of each document with a `path`, using (licence id, text) templates.

    `basis` is "own" or "inherited", `evidence_id` is the document containing the matched text, and
    `similarity` is its cosine similarity. A licence file that matches no template still overrides
    those in ancestor directories: its directory inherits a null licence. If a directory has several
    licence files, the best match is used, with ties broken by lowest id. Paths should be prefixed
    with their repository; otherwise different repositories share ancestors.

    A match must share at least two terms with its template, unless the template has fewer. A
    whole-file match takes precedence over a passage match, unless the passage is more similar and
    its licence is in `TITLE_MATCHED_LICENSES`.

    Ties within a file are broken by lowest licence id. Texts are scanned in full regardless of
    length. A null or empty text has no licence of its own, and a null path inherits none. Null and
    duplicate ids, extra columns and empty tables are handled as in the rest of this package.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    text = coalesce("text", lit("")).alias("text")
    unique_files = deduplicate_by_id(
        files.select(col("doc_id").cast("long"), "path", text)
    )
    directory_parts = split(regexp_replace("path", "(^|/)[^/]*$", ""), "/")
    matches = unique_files.drop("text").join(
        _match_file_licenses(unique_files, templates, threshold), "doc_id", "left"
    )
    file_licenses = materialise(
        matches.select(
            "doc_id",
            "path",
            F.filter(directory_parts, lambda name: ~name.isin("", ".")).alias(
                "directory"
            ),
            struct("license", "similarity", col("doc_id").alias("evidence_id")).alias(
                "own"
            ),
        )
    )
    directory_licenses = materialise(_resolve_directory_licenses(file_licenses))
    has_own = col("own.license").isNotNull()
    has_inherited = col("inherited").isNotNull()
    return (
        lookup_join(
            file_licenses, directory_licenses, ["directory"], ["doc_id"], "left"
        )
        .withColumn("found", when(has_own, col("own")).otherwise(col("inherited")))
        .withColumn("basis", when(has_own, "own").when(has_inherited, "inherited"))
        .select("doc_id", "path", "found.*", "basis")
    )
