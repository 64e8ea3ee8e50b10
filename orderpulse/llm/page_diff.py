"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with similar URLs share a template, so lines in their longest common subsequence (LCS) are removed. HTML markup
handles the two cases a diff cannot detect: boilerplate that varies between pages (ads, comments) is removed, and a
paragraph marked up as article content is preserved even if the neighbour quotes it.

Pages are sorted by URL as lists of line hashes. The HTML is parsed a second time to avoid storing the text, which is
shuffled only once, compressed, to join it with the neighbours' hashes.
"""

import json
import os
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderpulse.llm.alignment import compute_lcs_mask
from orderpulse.llm.batches import iter_slices, iter_texts
from orderpulse.llm.html_lines import ARTICLE, FURNITURE, Page, read_page
from orderpulse.llm.keys import get_hot_keys_from_counts, slice_large_groups
from orderpulse.operators.ordered import lead, lag, running_sum
from orderpulse.operators.skew import salted_join
from orderpulse.operators.tasks import register_pickle_by_value
from orderpulse.storage.scratch import materialize

register_pickle_by_value(__name__)

# Capture groups: (1) the host, without user info or port; (2) the path, including the query string.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?([^#]*)"
# A difference shorter than this is treated as a date or counter rather than distinct content.
_STAMP_CHARS = 50


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each input row (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text``, ``neighbour_path`` and ``n_shared_lines``. ``text`` holds the remaining
    blocks joined by blank lines, and is empty if the HTML is null or has no text.

    The neighbour is the previous or next page in path order, whichever has the longer common path prefix; ties go to
    the previous page. Duplicates of a page, including duplicate rows, are never its neighbours. A page adjacent only
    to its own revisions uses the nearest page with different content. If a host has three or more pages and all look
    like revisions, the lines common to all of them are treated as the template, unless removing them would leave
    little more than a date. Any other page with no neighbour, or no host in its URL, is cleaned using markup only.
    """
    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).alias("host")
    path = F.regexp_extract("url", _URL_PATTERN, 2).alias("path")
    with_url_parts = pages.select("page_id", "url", "html", host, path)
    story_key = F.struct("host", "parsed.story").alias("story")

    # Deduplicate by story (host and content hash), keeping the lowest path, so a page is never diffed against a copy.
    outline_udf = F.arrow_udf(
        _build_outlines,
        "struct<story long, headline long, hashes array<long>, sizes array<int>>",
    )
    model = F.struct("path", "parsed.headline", "parsed.hashes", "parsed.sizes")
    stories = (
        with_url_parts.filter("host != ''")
        .withColumn("parsed", outline_udf("html"))
        .groupBy(story_key)
        .agg(F.min(model).alias("model"), F.count("*").alias("count"))
    )
    stories = materialize(stories, "stories")
    models = stories.filter("size(model.hashes) > 0").select(
        "story", "story.host", "model.path", "model"
    )
    host_slices = slice_large_groups(models, "host", ["path", "story"])
    neighbours = host_slices.scan(models, before=lag("model"), after=lead("model"))
    neighbour_cols = (
        F.col(side).dropFields("sizes").alias(side) for side in ("before", "after")
    )

    parsed = with_url_parts.withColumn(
        "parsed",
        F.arrow_udf(_serialize_pages, "struct<story long, page binary>")("html"),
    )
    # Pages without a host have no neighbour. Give each a synthetic join key so they don't all land in one task.
    parsed = parsed.withColumn(
        "host", F.expr("IF(host != '', host, concat('/', xxhash64(page_id, url)))")
    )
    with_neighbours = salted_join(
        parsed.select("page_id", "url", "path", story_key, "parsed.page"),
        neighbours.select("story", *neighbour_cols).join(
            _find_non_revision_neighbours(neighbours), "story", "left"
        ),
        get_hot_keys_from_counts(stories, "story", ["page_id", "url"]),
        "left",
    )
    diff_udf = F.arrow_udf(
        _diff_pages, "struct<text string, neighbour_path string, n_shared_lines long>"
    )
    result = diff_udf(
        F.struct("page", "path", "before", "after", "earlier", "later", "host_lines")
    ).alias("result")
    return with_neighbours.select("page_id", "url", result).select(
        "page_id", "url", "result.*"
    )


def _find_non_revision_neighbours(neighbours: DataFrame) -> DataFrame:
    """For each ``story`` in a run of consecutive revisions, find the ``earlier`` and ``later`` stories around the run.

    A run that spans its entire host has neither. It gets ``host_lines``, the line hashes common to all its stories.
    """
    # Mark as nondeterministic so the optimiser doesn't evaluate the UDF twice, in the filter and in the projection.
    is_revision_udf = F.arrow_udf(_flag_revision_pairs, "boolean").asNondeterministic()
    revisions = (
        neighbours.withColumns(
            {
                "starts": ~is_revision_udf("model", "before"),
                "ends": ~is_revision_udf("model", "after"),
            }
        )
        .filter("NOT (starts AND ends)")
        .withColumns(
            {
                "earlier": F.expr("IF(starts, before, NULL)"),
                "later": F.expr("IF(ends, after, NULL)"),
            }
        )
        .select("story", "host", "path", "model.hashes", "starts", "earlier", "later")
    )
    revisions = materialize(revisions, "revisions")
    revisions = slice_large_groups(revisions, "host", ["path", "story"]).scan(
        revisions, number=running_sum("IF(starts, 1L, 0L)")
    )
    revisions = materialize(
        revisions.withColumn("run", F.struct("host", "number")), "numbered-revisions"
    )
    boundary_aggs = (
        F.max(side).dropFields("sizes").alias(side) for side in ("earlier", "later")
    )
    runs = materialize(
        revisions.groupBy("run").agg(*boundary_aggs, F.count("*").alias("count")),
        "runs",
    )
    hot_keys = get_hot_keys_from_counts(runs, "run", ["story"])
    full_host_runs = runs.filter(
        "earlier IS NULL AND later IS NULL AND count > 2"
    ).select("run", "count")
    templates = (
        salted_join(
            revisions.select("run", "story", "hashes"), full_host_runs, hot_keys
        )
        .select("run", "count", F.explode(F.array_distinct("hashes")).alias("line"))
        .groupBy("run", "count", "line")
        .agg(F.count("*").alias("uses"))
        .filter("uses = count")
        .groupBy("run")
        .agg(F.collect_list("line").alias("host_lines"))
    )
    run_neighbours = salted_join(
        revisions.select("run", "story"), runs.join(templates, "run", "left"), hot_keys
    )
    return materialize(
        run_neighbours.select("story", "earlier", "later", "host_lines"),
        "beyond-revisions",
    )


def _build_outlines(column: pa.Array) -> pa.Array:
    pages = map(read_page, iter_texts(column))
    outlines = (
        (
            _hash_main_content(page),
            _hash(page.headline),
            list(map(_hash, page.lines)),
            _get_content_lengths(page),
        )
        for page in pages
    )
    list_fields = {"hashes": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32())}
    return pa.array(
        outlines,
        pa.struct({"story": pa.int64(), "headline": pa.int64(), **list_fields}),
    )


def _flag_revision_pairs(models: pa.Array, others: pa.Array) -> pa.Array:
    """Flag pairs in which either page looks like a revision of the other, ignoring line order."""

    def is_revision_of(model: dict, other: dict) -> bool:
        other_hashes = set(other["hashes"])
        shared_chars = sum(
            size
            for line_hash, size in zip(model["hashes"], model["sizes"])
            if line_hash in other_hashes
        )
        return _is_revision(
            shared_chars / max(sum(model["sizes"]), 1),
            model["headline"],
            other["headline"],
        )

    pairs = ((model.as_py(), other.as_py()) for model, other in zip(models, others))
    return pa.array(
        (
            b is not None and (is_revision_of(a, b) or is_revision_of(b, a))
            for a, b in pairs
        ),
        pa.bool_(),
    )


def _serialize_pages(column: pa.Array) -> pa.Array:
    pages = map(read_page, iter_texts(column))
    compressor = zstandard.ZstdCompressor()
    serialized = (
        (
            _hash_main_content(page),
            compressor.compress(json.dumps(page, ensure_ascii=False).encode()),
        )
        for page in pages
    )
    return pa.array(serialized, pa.struct({"story": pa.int64(), "page": pa.binary()}))


def _diff_pages(column: pa.Array) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()

    def diff_row(row: dict) -> tuple:
        page = Page(*json.loads(decompressor.decompress(row["page"])))
        pairs = (row["before"], row["after"]), (row["earlier"], row["later"])
        neighbours = [
            other
            for pair in pairs
            for other in _sort_by_common_prefix(row["path"], pair)
        ]
        return _diff_page(page, neighbours, row["host_lines"] or [])

    result_type = pa.struct(
        {
            "text": pa.string(),
            "neighbour_path": pa.string(),
            "n_shared_lines": pa.int64(),
        }
    )
    return pa.concat_arrays(
        [
            pa.array(map(diff_row, chunk.to_pylist()), result_type)
            for chunk in iter_slices(column, 256)
        ]
    )


def _sort_by_common_prefix(path: str, others: tuple[dict | None, ...]) -> list[dict]:
    return sorted(
        filter(None, others),
        key=lambda other: -len(os.path.commonprefix([path, other["path"]])),
    )


def _diff_page(
    page: Page, neighbours: list[dict], host_lines: list[int]
) -> tuple[str, str | None, int]:
    hashes = np.fromiter(map(_hash, page.lines), np.int64)
    sizes = np.array(_get_content_lengths(page), np.int64)
    is_content = np.array(page.zones) != FURNITURE
    is_article = np.array(page.zones) == ARTICLE
    is_template = np.isin(hashes, np.array(host_lines, np.int64))
    is_template &= sizes[~is_template].sum() >= _STAMP_CHARS
    drop_mask, neighbour_path = is_template, None
    for neighbour in neighbours:
        is_shared = compute_lcs_mask(hashes, np.array(neighbour["hashes"]))
        overlap_ratio = sizes[is_shared & ~is_template].sum() / max(
            sizes[~is_template].sum(), 1
        )
        if not _is_revision(overlap_ratio, _hash(page.headline), neighbour["headline"]):
            drop_mask = is_shared | is_template
            neighbour_path = neighbour["path"]
            break
    return (
        "\n\n".join(compress(page.lines, is_content & ~drop_mask | is_article)),
        neighbour_path,
        int(drop_mask.sum()),
    )


def _is_revision(
    overlap_ratio: float, headline_hash: int, other_headline_hash: int
) -> bool:
    return (
        overlap_ratio == 1
        or overlap_ratio > 0.5
        and headline_hash == other_headline_hash != 0
    )


def _get_content_lengths(page: Page) -> list[int]:
    """Return the length of each line, or 0 for boilerplate lines."""
    return [
        0 if zone == FURNITURE else len(line)
        for line, zone in zip(page.lines, page.zones)
    ]


def _hash_main_content(page: Page) -> int:
    return _hash(
        "\n".join(
            line for line, zone in zip(page.lines, page.zones) if zone != FURNITURE
        )
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1 if text else 0
