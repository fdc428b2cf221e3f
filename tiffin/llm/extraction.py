"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Each page is split into blocks at block-level tags, skipping elements marked up as boilerplate.
The first pass classifies each block independently by length, link density and stop-word density.
The second pass resolves ambiguous blocks using their nearest good or bad neighbours.
The rules follow Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tiffin.llm.html_blocks import Block, extract_blocks
from tiffin.llm.stop_words import STOP_WORDS
from tiffin.llm.words import iter_text_chunks

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near-good"
SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 160
    few_stop_words: float = 0.10
    many_stop_words: float = 0.20
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the text of a page's content blocks, one per line."""
        blocks = extract_blocks(html)
        # If the markup identifies the main content, use only that and treat its boundaries as good.
        max_marking = max((block.marking for block in blocks), default=0)
        blocks = [block for block in blocks if block.marking == max_marking]
        labels = [self.judge_alone(block) for block in blocks]
        keep_mask = _classify_by_context(
            blocks, labels, edge=GOOD if max_marking else BAD
        )
        return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)

    def judge_alone(self, block: Block) -> str:
        """Classify a block without context (first pass).

        Within marked-up main content, text without stop words may be a table, code or another
        language, so it is deferred to the second pass instead of being rejected.
        """
        link_threshold = (
            self.max_link_density_in_article if block.marking else self.max_link_density
        )
        if block.link_density > link_threshold and not (
            block.marking and block.is_title
        ):
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return (
            NEAR_GOOD
            if stop_word_density >= self.few_stop_words or block.marking
            else BAD
        )


def _classify_by_context(
    blocks: Sequence[Block], labels: list[str], edge: str
) -> Iterator[bool]:
    """Yield whether to keep each block (second pass). ``edge`` is the label beyond both ends."""
    if edge == GOOD or GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    labels = [
        (GOOD if GOOD in neighbours else BAD) if label == NEAR_GOOD else label
        for label, neighbours in zip(labels, _get_neighbour_labels(labels, edge))
    ]
    for block, label, (prev_label, next_label) in zip(
        blocks, labels, _get_neighbour_labels(labels, edge)
    ):
        if label != SHORT:
            yield label == GOOD
        elif block.is_heading:
            yield next_label == GOOD or (block.is_title and GOOD in (edge, *labels))
        elif block.marking or block.is_paragraph:
            yield GOOD in (prev_label, next_label)
        else:
            yield prev_label == next_label == GOOD


def _get_neighbour_labels(
    labels: Sequence[str], edge: str
) -> Iterable[tuple[str, str]]:
    def get_preceding_labels(ordered_labels: Iterable[str]) -> list[str]:
        result, last_label = [], edge
        for label in ordered_labels:
            result.append(last_label)
            last_label = label if label in (GOOD, BAD) else last_label
        return result

    return zip(
        get_preceding_labels(labels), reversed(get_preceding_labels(reversed(labels)))
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in order, separated by newlines.

    Character references are decoded, and whitespace within a block is collapsed. The whole page is
    parsed, even if it is very long or malformed, and no shuffle is needed. Null, empty and
    boilerplate-only pages produce an empty string. Duplicate rows are kept, empty input gives an
    empty result, and an existing ``text`` column is replaced.
    """

    def extract_batch(html_array: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    [rules.main_text(page.decode(errors="replace")) for page in chunk]
                )
                for _, chunk in iter_text_chunks(html_array)
            ]
        )

    return pages.withColumn("text", arrow_udf(extract_batch, "string")(html_col))
