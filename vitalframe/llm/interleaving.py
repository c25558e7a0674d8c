"""Build the text of a data mixture by splitting documents into the chunks ``mix_sources`` assigns.

The ordering is computed from document sizes alone. Each text is then matched with its list of
placements once and split in a single pass, so a long document is never duplicated per block. Only
built-in Spark expressions are used.
"""

from pyspark.sql import DataFrame

from vitalframe.functions import named
from vitalframe.llm.frames import materialize
from vitalframe.llm.mixing import Weights, mix_sources

# A struct key is null-safe: null ids and sources compare as equal.
_DOCUMENT_STRUCT = "struct(doc_id, source, xxhash64(text) AS content) AS document"


def interleave_texts(
    documents: DataFrame, weights: Weights, block_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Return the selected chunks of ``documents``, which form the mixture in ``position`` order.

    Each row has the chunk's ``text``, its document's ``doc_id``, ``source`` and ``target_weight``,
    its ``start`` offset in the document, its ``slot``, and its ``position`` (the offset in the
    mixture, in code points). At every position, each source deviates from its target share by less
    than ``block_size`` characters. ``weights`` and tie-breaking follow ``mix_sources``. The mixture
    ends as soon as any source cannot fill a block, which may truncate another source's document.

    Null texts, empty texts and sources without a weight produce no chunks. A long text produces
    many. Duplicate rows count once, other columns are ignored, and empty input gives empty output.
    """
    texts = documents.filter("text <> ''").selectExpr(_DOCUMENT_STRUCT, "text")
    sizes = texts.selectExpr(
        "document", "document.*", "length(text) AS size"
    ).distinct()
    position_expr = f"slot * {block_size} + block_offset AS position"
    placement_expr = f"struct(start, length, target_weight, slot, {position_expr})"
    placements = (
        mix_sources(materialize(sizes, "sizes"), weights, block_size, "size", seed)
        .filter("selected")
        .groupBy("document")
        .agg(*named(places=f"sort_array(collect_list({placement_expr}))"))
    )
    # A single groupBy deduplicates rows and attaches the placements, so texts are shuffled once.
    texts_with_placements = (
        texts.unionByName(materialize(placements, "places"), allowMissingColumns=True)
        .groupBy("document")
        .agg(*named(text="any_value(text, true)", places="any_value(places, true)"))
        .filter("places IS NOT NULL")
    )
    chunked = texts_with_placements.selectExpr(
        "document", "places", f"{_text_parts_expr(block_size)} AS text"
    )
    return chunked.selectExpr("document", "inline(arrays_zip(places, text))").select(
        "document.doc_id",
        "document.source",
        *(f"places.{name}" for name in ("target_weight", "start", "slot", "position")),
        "text",
    )


def _text_parts_expr(block_size: int) -> str:
    """Build a SQL expression that splits ``text`` into one chunk per entry in ``places``.

    Every chunk after the first starts on a block boundary.
    """
    # Java runs a possessive quantifier as a loop, whereas a greedy one can recurse per character.
    block_pattern = f"(?s).{{1,{block_size}}}+"
    blocks_expr = (
        f"regexp_extract_all(substr(text, places[0].length + 1), '{block_pattern}', 0)"
    )
    return f"slice(array_prepend({blocks_expr}, left(text, places[0].length)), 1, size(places))"
