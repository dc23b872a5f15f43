"""SQL expression builders for arrays of offsets and spans that scale to very long documents."""


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``name`` bound to ``value``.

    Catalyst may inline a regular column into a lambda and re-evaluate it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def indices(count: str) -> str:
    """Build SQL for the array 0, 1, ..., ``count`` - 1, which is empty if ``count`` <= 0."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def merge_spans(starts: str, width: int) -> str:
    """Build SQL that merges the spans of length ``width`` beginning at the distinct ``starts``.

    The resulting (start, end) spans are sorted, end-exclusive, and neither overlapping nor adjacent.
    """
    first_starts = (
        f"filter(_sorted, (_at, _i) -> _i = 0 OR _at > _sorted[_i - 1] + {width})"
    )
    is_last = f"_i = size(_sorted) - 1 OR _sorted[_i + 1] > _at + {width}"
    last_starts = f"filter(_sorted, (_at, _i) -> {is_last})"
    span = f"named_struct('start', _first, 'end', _last + {width})"
    merged = f"zip_with({first_starts}, {last_starts}, (_first, _last) -> {span})"
    return let("_sorted", f"sort_array({starts})", merged)


def exclude_spans(items: str, spans: str) -> str:
    """Build SQL that drops the elements of ``items`` covered by the sorted, disjoint ``spans``."""
    gap_start = f"coalesce(get({spans}, _gap - 1).end, 0)"
    gap_end = f"coalesce(get({spans}, _gap).start, size(_items))"
    slice_gap = f"_gap -> slice(_items, {gap_start} + 1, {gap_end} - {gap_start})"
    return let(
        "_items", items, f"flatten(transform(sequence(0, size({spans})), {slice_gap}))"
    )


def exclusive_prefix_sums(numbers: str, block: int = 256) -> str:
    """Build SQL that maps each element of an integer array to the sum of the preceding elements.

    Appending to an array copies it, so the sums are computed within blocks and then across blocks.
    """

    def scan(values: str, initial: str) -> str:
        step = "(_sums, _n) -> array_append(_sums, element_at(_sums, -1) + _n)"
        return (
            f"slice(aggregate({values}, array({initial}), {step}), 1, size({values}))"
        )

    block_indices = indices(f"int(ceil(size(_numbers) / {block}))")
    blocks = (
        f"transform({block_indices}, _b -> slice(_numbers, _b * {block} + 1, {block}))"
    )
    totals = (
        "transform(_blocks, _block -> aggregate(_block, 0, (_sum, _n) -> _sum + _n))"
    )
    scan_block = f"(_block, _before) -> {scan('_block', '_before')}"
    sums = f"flatten(zip_with(_blocks, {scan('_totals', '0')}, {scan_block}))"
    return let(
        "_numbers", numbers, let("_blocks", blocks, let("_totals", totals, sums))
    )
