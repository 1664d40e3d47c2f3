"""Split long texts into overlapping chunks and reassemble the per-chunk results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split(texts: DataFrame, chunk_bytes: int, overlap: int) -> DataFrame:
    """Return one row per ``chunk_bytes`` chunk, extended by ``overlap`` bytes on each side.

    The overlap includes every window that covers a byte of the chunk itself, which starts at
    ``offset``. ``n_bytes`` is the size of the full text, and ``digest`` distinguishes multi-chunk
    texts that share an id.
    """
    offsets_sql = f"sequence(0, greatest(length(text) - 1, 0), {chunk_bytes})"
    left_overlap_sql = f"least(at, {overlap})"
    chunk_sql = f"substring(text, at - {left_overlap_sql} + 1, {left_overlap_sql} + {chunk_bytes + overlap})"
    digest_sql = f"if(length(text) > {chunk_bytes}, unhex(sha2(text, 256)), NULL)"
    fields_sql = f"'n_bytes', bigint(length(text)), 'digest', digest, 'offset', at, 'text', {chunk_sql}"
    # The outer lambda evaluates the digest once, and the full text is not copied into each chunk.
    chunks_lambda = (
        f"digest -> transform({offsets_sql}, at -> named_struct({fields_sql}))"
    )
    return texts.selectExpr(
        "id", f"inline(transform(array({digest_sql}), {chunks_lambda})[0])"
    )


def reassemble_texts(chunks: DataFrame) -> DataFrame:
    """Combine per-chunk ``removed`` spans and ``kept`` bytes into one row per text.

    Duplicate rows produce identical chunks, which are counted rather than collected. Spans that
    touch at a chunk boundary are merged.
    """
    text_keys = ["id", "digest", "n_bytes"]
    distinct_chunks = chunks.groupBy(*text_keys, "offset").agg(
        F.count("*").alias("copies"),
        F.first(F.struct("offset", "removed", "kept")).alias("piece"),
    )
    starts_sql = "array_except(spans.start, spans.end)"
    ends_sql = "array_except(spans.end, spans.start)"
    return (
        distinct_chunks.groupBy(*text_keys, "copies")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .withColumn("spans", F.flatten("pieces.removed"))
        .selectExpr(
            "id",
            "n_bytes",
            f"zip_with({starts_sql}, {ends_sql}, (a, b) -> named_struct('start', a, 'end', b)) AS removed",
            "binary(array_join(cast(pieces.kept AS array<string>), '')) AS kept",
            "explode(sequence(1, copies)) AS copy",
        )
        .drop("copy")
    )
