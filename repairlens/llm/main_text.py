"""Extract the main text of web pages by diffing each against its nearest neighbours on the site.

Pages with similar URLs share a template. Pages are sorted by host and path, each is aligned with
the adjacent pages using a longest common subsequence (LCS) of text lines, and the shared lines are
removed. This detects boilerplate even when the markup does not identify it.

Diffing alone gives both false positives and false negatives, so explicit markup takes precedence.
This keeps article paragraphs that a neighbour also quotes, and drops ads and comments, which differ
from page to page (see ``extract_visible_lines``).

Only outlines, which hold one hash per line, are sorted. They are partitioned into even ranges, so
large hosts do not cause skew, and the full pages are shuffled only once.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.llm.page_lines import extract_visible_lines
from repairlens.llm.rows import (
    Materializer,
    pack_columns,
    materialize_result,
    unpack_columns,
    workspace,
)
from repairlens.llm.tasks import compute_in_chunks
from repairlens.llm.urls import extract_host, extract_path
from repairlens.operators.joins import lookup
from repairlens.operators.ordered import with_global_row_number
from repairlens.operators.skew import find_hot_keys

# A neighbour sharing more than this fraction of a page's text is a mirror and reveals no template.
MIRROR_THRESHOLD = 0.95

_PAGES_PER_WINDOW = 32
_OUTLINE_SCHEMA = "hashes array<bigint>, weights array<int>"


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def _align_lines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the ``left`` lines in an LCS, using linear space (Hirschberg, 1975)."""
    if np.array_equal(left, right):
        return np.ones(len(left), bool)
    if len(left) <= 1 or not len(right):
        return np.array([line in right for line in left], bool)
    top = left[: len(left) // 2]
    bottom = left[len(left) // 2 :]
    suffix_lengths = _lcs_prefix_lengths(bottom[::-1], right[::-1])[::-1]
    split = np.argmax(_lcs_prefix_lengths(top, right) + suffix_lengths)
    return np.append(
        _align_lines(top, right[:split]), _align_lines(bottom, right[split:])
    )


def find_common_lines(lines: Sequence[int], other_lines: Sequence[int]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    common = set(lines).intersection(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common]
    left = [lines[i] for i in indices]
    right = [line for line in other_lines if line in common]
    if left == right:
        return set(indices)
    return {
        i
        for i, in_lcs in zip(indices, _align_lines(np.array(left), np.array(right)))
        if in_lcs
    }


def _build_outlines(htmls: pa.Array) -> list:
    pages = [extract_visible_lines(html) for html in htmls.to_pylist()]
    return [
        [
            [xxhash.xxh3_64_intdigest(line.text) >> 1 for line in lines]
            for lines in pages
        ],
        [[len(line.text) * line.eligible for line in lines] for lines in pages],
    ]


def _compare_outlines(_: pa.Array, *outlines: pa.Array) -> list:
    """Return the indices of the lines each page shares with all its non-mirror neighbours."""
    shared = []
    for hashes, weights, neighbours in zip(
        *(column.to_pylist() for column in outlines)
    ):
        threshold = MIRROR_THRESHOLD * sum(weights)
        aligned = [
            find_common_lines(hashes, neighbour_hashes)
            for neighbour_hashes in neighbours
        ]
        templates = [
            lines for lines in aligned if sum(weights[i] for i in lines) <= threshold
        ]
        shared.append(sorted(set.intersection(*templates)) if templates else [])
    return [shared]


def _common_path_depth(neighbour: str) -> Column:
    """Count the leading path segments shared with a neighbour, plus one; null if hosts differ."""
    segments = F.split("path", "/"), F.split(f"{neighbour}.path", "/")
    matches = F.zip_with(*segments, lambda left, right: left.eqNullSafe(right))
    first_difference = F.array_position(F.array_append(matches, False), False)
    return F.when(F.col("host") == F.col(f"{neighbour}.host"), first_difference)


def _with_nearest_neighbours(outlines: DataFrame) -> DataFrame:
    """Add the outline of the adjacent page with the longer common path, or of both on a tie."""
    ranked = with_global_row_number(outlines, ["host", "path", "page"], "rank")
    # Replicate boundary pages into the adjacent window so that lag and lead can see them.
    window_ids = [
        F.floor((F.col("rank") + offset) / _PAGES_PER_WINDOW) for offset in (0, -1, 1)
    ]
    replicated = ranked.withColumn(
        "window", F.explode(F.array_distinct(F.array(*window_ids)))
    )
    page = F.struct("host", "path", "hashes")
    window_spec = Window.partitionBy("window").orderBy("rank")
    adjacent = {
        "before": F.lag(page).over(window_spec),
        "after": F.lead(page).over(window_spec),
    }
    max_depth = F.greatest(*map(_common_path_depth, adjacent))
    nearest = [
        F.when(_common_path_depth(side) == max_depth, F.col(side)["hashes"])
        for side in adjacent
    ]
    paired = replicated.withColumns(adjacent).where(F.col("window") == window_ids[0])
    return paired.withColumn("partners", F.array_compact(F.array(*nearest)))


def _page_key() -> Column:
    url_hash = F.xxhash64(extract_host("url"), extract_path("url"))
    return F.struct(url_hash.alias("place"), F.xxhash64("html").alias("content"))


def _find_shared_lines(outlines: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the ``shared`` line indices for each ``page``, omitting pages that have none."""
    comparable = outlines.where((F.col("host") != "") & (F.size("hashes") > 0))
    paired = _with_nearest_neighbours(materialize(comparable.dropDuplicates(["page"])))
    shared = compute_in_chunks(
        _compare_outlines,
        ["path", "hashes", "weights", "partners"],
        "shared array<int>",
    )
    return paired.select("page", shared).where(F.size("shared") > 0)


def _remove_boilerplate(htmls: pa.Array, shared: pa.Array) -> list:
    texts, line_counts, removed_counts = [], [], []
    for html, shared_indices in zip(htmls.to_pylist(), shared.to_pylist()):
        lines = extract_visible_lines(html)
        removed = {
            i
            for i in shared_indices or ()
            if not (lines[i].eligible and lines[i].vouched)
        }
        remaining = [line for i, line in enumerate(lines) if i not in removed]
        texts.append(" ".join(line.text for line in remaining if line.eligible))
        line_counts.append(len(lines))
        removed_counts.append(len(removed))
    return [texts, line_counts, removed_counts]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, with its blocks joined by single spaces.

    Also adds ``n_lines``, the number of visible lines, and ``n_template_lines``, the number removed
    by diffing. Existing columns with these three names are overwritten.

    Returns one row per input row, and duplicate rows get identical results. Null or empty HTML
    gives an empty text. Malformed markup is parsed on a best-effort basis. A page with no host in
    its ``url``, or the only page on its host, has no neighbour and is filtered by markup alone.
    Pages with the same path are ordered by a hash.
    """
    with workspace(pages.sparkSession, "page-outlines") as materialize:
        url_columns = extract_host("url").alias("host"), extract_path("url").alias(
            "path"
        )
        outline = compute_in_chunks(_build_outlines, ["html"], _OUTLINE_SCHEMA)
        outlines = materialize(
            pages.select(_page_key().alias("page"), *url_columns, outline)
        )
        shared = materialize_result(
            _find_shared_lines(outlines, materialize), "template-lines"
        )
        hot_keys = find_hot_keys(outlines, ["page"])
    joined = lookup(pack_columns(pages, page=_page_key()), shared, ["page"], hot_keys)
    ddl = "text string, n_lines bigint, n_template_lines bigint"
    return unpack_columns(
        joined.select(
            "row", compute_in_chunks(_remove_boilerplate, ["row.html", "shared"], ddl)
        )
    )
