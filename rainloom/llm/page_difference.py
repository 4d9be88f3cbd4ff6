"""Extract the main text of web pages by removing lines shared with a neighbouring page on the same site.

Pages with similar paths on the same host nearly always use the same template. Their lines are aligned by longest
common subsequence (LCS), and the matching lines are treated as the template. Boilerplate that varies between pages,
such as adverts and comments, cannot be detected by comparison; `html_lines` recognises it by its markup.
"""

from collections import Counter
from itertools import accumulate
from os.path import commonprefix

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainloom.llm.html_lines import Line, extract_page_lines
from rainloom.llm.rows import batched_udf, pack_rows, salted_join, unpack_rows
from rainloom.operators.groups import attach
from rainloom.workspace import materialize

# Skips the optional scheme and user info, then captures the host and the path with its query string.
URL_PARTS = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"

# A neighbour sharing more than this fraction of a page's text is a near-duplicate and cannot identify the template.
DUPLICATE_OVERLAP_THRESHOLD = 0.9

OUTLINE_SCHEMA = "array<struct<hash: long, length: int, protected: boolean>>"
NEIGHBOUR_SIDES = {"before": F.lag, "after": F.lead}


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Add `text` (the article's lines in page order) and `n_template_lines` (the number of template lines removed).

    Each page is compared with the closer of its two neighbours in its host's path order: the one with the longer
    common prefix, or the earlier one on a tie. Any number of near-duplicates are skipped when choosing neighbours.
    Paragraphs and headings inside <article> or <main> are never removed as template lines, since different articles
    may share a sentence. If these elements contain most of the remaining text, lines outside them are also dropped.

    Null or empty HTML produces empty text, and long pages are not truncated. A page with no host, or whose host has
    only near-duplicates, is cleaned using markup alone. Duplicate rows, and pages on the same host with identical
    lines, get the same text. The added columns overwrite input columns of the same name, and empty input returns no
    rows.
    """
    url = F.col("row")[url_column]
    html = F.col("row")[html_column]
    rows = pack_rows(pages, F.xxhash64(F.isnull(url_column), url_column, html_column))
    outlines = rows.select(
        "doc",
        F.lower(F.regexp_extract(url, URL_PARTS, 1)).alias("host"),
        F.regexp_extract(url, URL_PARTS, 2).alias("path"),
        batched_udf(lambda: _extract_line_metadata, OUTLINE_SCHEMA)(html).alias(
            "lines"
        ),
    )
    templates = _detect_templates(
        materialize(outlines.filter("host != ''")).filter("size(lines) > 0")
    )
    text = batched_udf(lambda: _extract_main_text, "string")(html, F.col("template"))
    n_lines = F.coalesce(F.array_size("template"), F.lit(0))
    return unpack_rows(
        attach(rows, templates, ["doc"], "left", hot_groups=False),
        text=text,
        n_template_lines=n_lines,
    )


def find_lcs_positions(left: list, right: list) -> list[int]:
    """Return the ascending positions in `left` of one longest common subsequence with `right`.

    Uses Hirschberg's algorithm with bit-parallel rows, so the full dynamic programming table is never held in memory.
    """
    common_items = set(left) & set(right)
    positions = [pos for pos, item in enumerate(left) if item in common_items]
    lcs_indices = _lcs_indices(
        [left[pos] for pos in positions],
        [item for item in right if item in common_items],
    )
    return [positions[i] for i in lcs_indices]


def _lcs_indices(left: list, right: list) -> list[int]:
    if left == right:
        return list(range(len(left)))
    if not right or len(left) <= 1:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = max(
        range(len(right) + 1), key=lambda i: forward[i] + backward[len(right) - i]
    )
    return _lcs_indices(left[:mid], right[:split]) + [
        mid + i for i in _lcs_indices(left[mid:], right[split:])
    ]


def _lcs_lengths(left: list, right: list) -> list[int]:
    """Return the LCS length between `left` and each prefix of `right`."""
    position_masks = Counter()
    for pos, item in enumerate(right):
        position_masks[item] |= 1 << pos
    row = full_mask = (1 << len(right)) - 1
    for item in left:
        matches = row & position_masks[item]
        row = ((row + matches) | (row - matches)) & full_mask
    return [0, *accumulate(bit == "0" for bit in reversed(f"{row:0{len(right)}b}"))]


def _extract_line_metadata(html: str | None) -> list[tuple]:
    return [
        (_hash_line(line), len(line.text), line.in_article and line.is_prose)
        for line in extract_page_lines(html)
    ]


def _hash_line(line: Line) -> int:
    return int.from_bytes(
        xxhash.xxh3_64_digest(line.text.encode(errors="replace")), signed=True
    )


def _detect_templates(outlines: DataFrame) -> DataFrame:
    """Return the `template` line positions of each `doc` that has any, deduplicating pages per host to compare them."""
    outlines = outlines.withColumn("version", F.xxhash64("host", "lines"))
    by_version = outlines.groupBy("version", "host", "lines")
    versions = by_version.agg(F.min("path").alias("path"), F.count("*").alias("n_rows"))
    templates = materialize(
        _with_neighbours(versions).select(
            "host", "version", "n_rows", _template_column(*NEIGHBOUR_SIDES)
        )
    )
    near_duplicates = templates.filter("template IS NULL")
    if not near_duplicates.isEmpty():
        pages = _assign_run_ids(
            materialize(
                versions.join(near_duplicates.select("host").distinct(), "host", "semi")
            )
        )
        rematched = _with_dissimilar_neighbours(
            pages.join(near_duplicates, "version", "semi"), pages
        )
        retried = rematched.select(
            "host", "version", "n_rows", _template_column(*NEIGHBOUR_SIDES)
        )
        templates = materialize(templates.filter("template IS NOT NULL").union(retried))
    doc_templates = salted_join(
        outlines.select("doc", "version"),
        templates.filter("size(template) > 0"),
        ["version"],
    )
    return doc_templates.select("doc", "template").distinct()


def _template_column(*neighbours: str) -> Column:
    template_udf = batched_udf(lambda: _find_template_lines, "array<int>")
    return template_udf(*map(F.col, ["path", "lines", *neighbours])).alias("template")


def _range_partition(outlines: DataFrame) -> DataFrame:
    partitioned = outlines.repartitionByRange("host", "path", "version").withColumn(
        "range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to keep partition ids stable downstream.
    return materialize(partitioned)


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add the pages `before` and `after` each page in its host's path order. A large host spans many partitions."""
    partitioned = _range_partition(outlines)
    page = F.struct("path", "version", "lines")
    boundaries = partitioned.groupBy("host", "range").agg(
        F.max(page).alias("before"), F.min(page).alias("after")
    )
    host_window = Window.partitionBy("host").orderBy("range")
    adjacent_pages = F.array_compact(
        F.array(
            *(shift(side).over(host_window) for side, shift in NEIGHBOUR_SIDES.items())
        )
    )
    overlap_rows = boundaries.select(
        "host", "range", adjacent_pages.alias("pages")
    ).select("host", "range", F.inline("pages"))
    combined = partitioned.withColumn("own", F.lit(True)).unionByName(
        overlap_rows, allowMissingColumns=True
    )
    partition_window = Window.partitionBy("host", "range").orderBy("path", "version")
    neighbours = {
        side: shift(page).over(partition_window)
        for side, shift in NEIGHBOUR_SIDES.items()
    }
    return combined.withColumns(neighbours).filter("own")


def _assign_run_ids(pages: DataFrame) -> DataFrame:
    """Assign a per-host `run` id to consecutive pages that differ only in lines unique to each page.

    Any other page shares the same lines with every page in a run, so one comparison per run is sufficient.
    """
    lines = pages.select("host", "version", F.explode("lines.hash").alias("hash"))
    line_versions = lines.groupBy("host", "hash").agg(
        F.min("version").alias("version"), F.max("version").alias("last")
    )
    unique_lines = (
        line_versions.filter("version = last")
        .groupBy("version")
        .agg(F.collect_list("hash").alias("unshared"))
    )
    shared_hash = F.xxhash64(
        F.filter(
            "lines.hash",
            lambda line: ~F.array_contains("unshared", line).eqNullSafe(True),
        )
    )
    partitioned = _range_partition(
        pages.join(unique_lines, "version", "left")
        .withColumn("core", shared_hash)
        .drop("unshared")
    )
    partition_window = Window.partitionBy("host", "range").orderBy("path", "version")
    with_run_starts = partitioned.withColumn(
        "opens", ~F.col("core").eqNullSafe(F.lag("core").over(partition_window))
    )
    with_local_ids = materialize(
        with_run_starts.withColumn("run", F.count_if("opens").over(partition_window))
    )
    run_counts = with_local_ids.groupBy("host", "range").agg(F.max("run").alias("runs"))
    run_offset = F.sum("runs").over(
        Window.partitionBy("host").orderBy("range")
    ) - F.col("runs")
    with_offsets = with_local_ids.join(
        run_counts.withColumn("earlier", run_offset), ["host", "range"]
    )
    return materialize(with_offsets.selectExpr(*pages.columns, "earlier + run AS run"))


def _with_dissimilar_neighbours(target_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the closest pages `before` and `after` each target page, skipping near-duplicates.

    The search distance roughly doubles on each pass.
    """
    page = F.struct("path", "version", "lines")
    runs = materialize(
        pages.groupBy("host", "run").agg(
            F.max(page).alias("before"), F.min(page).alias("after")
        )
    )
    pending = materialize(
        target_pages.withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
    )
    nearest = F.expr("min_by(other, IF(template IS NULL, NULL, step)) AS other")
    results, min_step = None, 1
    while not pending.isEmpty():
        steps = pending.withColumn(
            "step", F.explode(F.sequence(F.lit(min_step), F.lit(2 * min_step)))
        )
        pairs = steps.withColumn("run", F.expr("run + side * step")).join(
            runs, ["host", "run"]
        )
        pairs = pairs.withColumn("other", F.expr("IF(side < 0, before, after)")).select(
            "*", _template_column("other")
        )
        pass_results = materialize(pairs.groupBy("version", "side").agg(nearest))
        results = pass_results if results is None else results.union(pass_results)
        pending = materialize(
            pending.join(
                pass_results.filter("other IS NULL"), ["version", "side"], "semi"
            )
        )
        min_step = 2 * min_step + 1
    side_columns = F.expr("max(IF(side < 0, other, NULL)) AS before"), F.expr(
        "max(IF(side > 0, other, NULL)) AS after"
    )
    return target_pages.join(results.groupBy("version").agg(*side_columns), "version")


def _find_template_lines(
    path: str, lines: list[dict], *neighbours: dict | None
) -> list[int] | None:
    """Return the positions of unprotected lines shared with the closest of the `neighbours`.

    Return None if the page has unprotected lines but that neighbour is a near-duplicate.
    """
    if not any(neighbours) or all(line["protected"] for line in lines):
        return []
    hashes = [line["hash"] for line in lines]
    total_length = sum(line["length"] for line in lines)
    nearest = max(
        filter(None, neighbours),
        key=lambda neighbour: len(commonprefix([path, neighbour["path"]])),
    )
    shared_positions = find_lcs_positions(
        hashes, [line["hash"] for line in nearest["lines"]]
    )
    if (
        sum(lines[pos]["length"] for pos in shared_positions)
        > DUPLICATE_OVERLAP_THRESHOLD * total_length
    ):
        return None
    return [pos for pos in shared_positions if not lines[pos]["protected"]]


def _extract_main_text(html: str | None, template: list[int] | None) -> str:
    template_positions = set(template or ())
    remaining = [
        line
        for pos, line in enumerate(extract_page_lines(html))
        if pos not in template_positions
    ]
    article_lines = [line for line in remaining if line.in_article]
    is_mostly_article = 2 * sum(len(line.text) for line in article_lines) >= sum(
        len(line.text) for line in remaining
    )
    return "\n".join(
        line.text for line in (article_lines if is_mostly_article else remaining)
    )
