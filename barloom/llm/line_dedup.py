"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``min_lines`` lines, the line with the minimum hash is a *fingerprint*. Identical windows select
the same line, so every repeat of that length is guaranteed to share a fingerprint with its earlier occurrence.
Positions are grouped by fingerprint, and fingerprints that occur more than once are extended left and right to
every full window that selected them. Identical extensions are grouped rather than joined pairwise, so even a line
found in a third of all documents costs no more than any other. Overlapping matches are merged into maximal runs.

A single line may be a whole paragraph, so a run shorter than a window is also fingerprinted if it has enough
words or makes up its entire document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.corpus import DOC_ID, KEY, TEXT, Corpus
from barloom.llm.groups import with_group_aggregates
from barloom.llm.steps import steps, store

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, short_words: int = 50
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and the ``removed_lines`` indices for each document.

    A *passage* is a run of ``min_lines`` lines, or a shorter run that has more than ``short_words`` words or is a
    whole document. A line is removed if it is part of a passage identical to one that starts earlier, in the same
    or an earlier document. Passages are matched on the original input, and words are split on ASCII whitespace.
    Lines are split on line feeds, indexed from 0, and compared by a 64-bit hash after trimming whitespace.
    Blank lines are ignored when matching, and removed if they fall inside a repeated passage.

    A null text is treated as empty, which counts as one blank line. Among duplicate rows the first is kept, and
    null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    corpus = Corpus(docs)
    with steps(corpus.spark) as step:
        fingerprints = step(_compute_fingerprints(corpus, min_lines, short_words))
        shared_fingerprints = with_group_aggregates(
            fingerprints, ["hash"], [KEY, "line"], min_size=2
        )
        passages = step(shared_fingerprints.select(KEY, F.inline("extensions")))
        position = F.struct(KEY, "first")
        matches = with_group_aggregates(
            passages, ["hashes"], [KEY, "first"], min_size=2, earliest=F.min(position)
        )
        covered_lines = F.array_sort(
            F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
        )
        removed = store(
            matches.filter(position != F.col("earliest"))
            .groupBy(KEY)
            .agg(covered_lines.alias("removed_lines"))
        )

    doc_lines = corpus.texts.join(removed.hint("merge"), KEY, "left").select(
        DOC_ID,
        F.split(TEXT, "\n").alias("lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(kept_indices, lambda index: F.get("lines", index)), "\n"
    )
    return doc_lines.select(
        DOC_ID,
        text.alias(TEXT),
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
    )


def _compute_fingerprints(
    corpus: Corpus, min_lines: int, short_words: int
) -> DataFrame:
    """Return each line that has the leftmost minimum hash of some passage, with those passages as ``extensions``."""
    lines = corpus.texts.select(
        KEY, F.posexplode(F.split(TEXT, "\n")).alias("line", "content")
    )
    content = F.btrim("content", F.lit(_WHITESPACE_CHARS))
    # Cap the word count, since it only matters whether a run exceeds short_words.
    word_count = F.size(F.split(content, f"[{_WHITESPACE_CHARS}]+", short_words + 1))
    lines = lines.filter(content != "").select(
        KEY, "line", F.xxhash64(content).alias("hash"), word_count.alias("words")
    )

    doc_window = Window.partitionBy(KEY).orderBy("line")
    radius = min_lines - 1
    line_struct = F.struct("line", "hash", "words")
    context_lines = F.array(
        *(
            F.lead(line_struct, offset).over(doc_window)
            for offset in range(-radius, radius + 1)
        )
    )

    def build_extension(length: int, n_preceding: int) -> Column:
        start = radius - n_preceding
        before, *run, after = (
            F.get("around", index) for index in range(start - 1, start + length + 1)
        )
        hashes = F.array(*(line["hash"] for line in run))
        first = run[0]["line"]
        last = run[-1]["line"]
        is_fingerprint = F.isnotnull(first + last) & (
            F.array_position(hashes, F.array_min(hashes)) == n_preceding + 1
        )
        if length < min_lines:
            is_fingerprint &= (sum(line["words"] for line in run) > short_words) | (
                F.isnull(before) & F.isnull(after)
            )
        return F.when(
            is_fingerprint,
            F.struct(hashes.alias("hashes"), first.alias("first"), last.alias("last")),
        )

    extensions = [
        build_extension(length, n_preceding)
        for length in range(1, min_lines + 1)
        for n_preceding in range(length)
    ]
    extended = lines.withColumn("around", context_lines).withColumn(
        "extensions", F.array_compact(F.array(*extensions))
    )
    return extended.filter(F.size("extensions") > 0).drop("around", "words")
