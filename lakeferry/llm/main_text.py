"""Extract the main content of web pages using line-block text density.

With markup removed, an article is a long run of text-heavy lines: the text density in a sliding window rises
sharply where the article begins and drops to zero where it ends.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeferry.llm.arrays import chunk_by_size
from lakeferry.llm.batches import MAX_CHUNK_BYTES, sanitize_text
from lakeferry.llm.html_lines import CONTAINER_GAP, Line, extract_lines

WINDOW_LINES = CONTAINER_GAP
DENSITY_THRESHOLD_CHARS = 120
# Minimum weight for a text segment to be included, as a fraction of the highest-weighted dense segment.
MIN_SHARE = 0.3


def extract_articles(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Return page_id, url and the article `text` from each row's full `html`, as LF-joined blocks in page order.

    The text is empty if the page is null or contains only markup, boilerplate and links. If no window reaches
    `density_threshold` characters, the page's peak density is used instead, so very short articles are still
    found. Pages are streamed within each task: there is no shuffle, and Spark need not buffer the input rows
    while waiting for results.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), MAX_CHUNK_BYTES
            ):
                chunk = batch[chunk_slice]
                articles = pa.array(
                    _extract_pages(chunk["text"], window_lines, density_threshold),
                    chunk["text"].type,
                )
                yield chunk.drop_columns("text").append_column("text", articles)

    sanitized = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    return sanitized.mapInArrow(extract_batches, sanitized.schema)


def _extract_pages(
    pages: pa.Array, window_lines: int, density_threshold: int
) -> list[str]:
    articles = (
        _select_article_lines(extract_lines(page), window_lines, density_threshold)
        for page in pages.to_pylist()
    )
    return ["\n".join(line.text for line in lines) for lines in articles]


def _select_article_lines(
    lines: list[Line], window_lines: int, density_threshold: int
) -> list[Line]:
    weights = np.array([line.weight for line in lines])
    if not weights.any():
        return []
    # Entry i sums the window ending at line i. Link text keeps a segment contiguous but does not add to its density.
    window = np.ones(window_lines, np.int64)
    density = np.convolve(weights, window)
    has_text = np.convolve([len(line.text) for line in lines], window) > 0
    starts, ends = (
        np.flatnonzero(np.diff(has_text, prepend=False, append=False)).reshape(-1, 2).T
    )
    is_dense = np.maximum.reduceat(density, starts) >= min(
        density_threshold, density.max()
    )
    segment_weights = np.add.reduceat(weights, starts)

    segments = [
        [line for line in lines[start:end] if line.text]
        for start, end in zip(starts, ends)
    ]
    keep_mask = is_dense & (
        segment_weights >= MIN_SHARE * segment_weights[is_dense].max()
    )
    # Also keep short paragraphs between selected segments, and a heading directly above the first one.
    first, last = np.flatnonzero(keep_mask)[[0, -1]]
    for i in range(first, last):
        keep_mask[i] |= 2 * segment_weights[i] > sum(
            len(line.text) for line in segments[i]
        )
    if first and all(line.is_heading and line.weight for line in segments[first - 1]):
        keep_mask[first - 1] = True
    return [
        line for segment, keep in zip(segments, keep_mask) if keep for line in segment
    ]
