"""Resolve WARC not-modified revisit records to their original responses.

A crawler that receives "304 Not Modified" stores a revisit record without a payload. Its content
comes from the latest earlier full response for the same canonical URL, provided their validators
match. Headers are merged following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

Responses and revisits are ordered by time per URL, and hot URLs are split into time ranges.
Payloads are excluded from that shuffle: only the required ones move, once per block of revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.columns import ascii_lower, let
from tidelog.operators.broadcast import broadcast_if_small
from tidelog.operators.running import running_last, with_running_aggregates, total
from tidelog.scratch import materialize

RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, "
    "truncated string, http_status int, headers array<struct<name: string, value: string>>, "
    "payload_digest string, payload binary"
)

# Headers that a 304 must not update: those that describe the stored payload, and hop-by-hop
# headers.
_FIXED_HEADERS = [
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]
_URL_PATTERN = (
    r"(?s)^[\s<]*+([A-Za-z][A-Za-z0-9+.-]*+)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)


def resolve_revisits(
    records_df: DataFrame, *, revisits_per_task: int = 1024
) -> DataFrame:
    """Return one row per not-modified revisit in `records_df`, which follows `RECORD_SCHEMA`.

    Each row has the revisit's `record_id`, `target_uri`, `canonical_url` and `warc_date`, the
    `original_id` and `original_date` of the matched response, and an `outcome`:

    - `resolved`: `http_status`, `headers`, `payload_digest` and `payload` hold the full response.
    - `no_original`: no full response is strictly earlier, or the revisit has no usable URL or date.
    - `mismatch`: the payload digests, ETags or Last-Modified dates differ.
    - `unverified`: at least one record has validators, but the two have none in common.

    Those four columns are null unless the outcome is `resolved`. A full response has status 200, a
    date and a (possibly empty) payload, and is not truncated. Ties on date go to the greater
    `record_id`. Null headers are treated as empty, revisits are not deduplicated, and extra
    columns are ignored.
    """
    warc_type = F.lower("warc_type")
    has_full_payload = F.col("payload").isNotNull() & F.col("truncated").isNull()
    is_full_response = (
        (warc_type == "response") & (F.col("http_status") == 200) & has_full_payload
    )
    is_not_modified = F.coalesce(
        F.col("profile").endswith("/revisit/server-not-modified"),
        F.col("http_status") == 304,
    )
    headers = F.filter(
        F.coalesce("headers", F.array()), lambda field: field["name"].isNotNull()
    )
    normalized_df = records_df.select(
        *("record_id", "target_uri", "warc_date", "payload_digest", "payload"),
        headers.alias("headers"),
        canonical_url(F.col("target_uri")).alias("canonical_url"),
        F.xxhash64("record_id", "target_uri", "headers", "payload_digest").alias(
            "version"
        ),
        F.when(is_full_response & F.col("warc_date").isNotNull(), True)
        .when((warc_type == "revisit") & is_not_modified, False)
        .alias("is_response"),
    ).filter(F.col("is_response").isNotNull())

    response = F.struct(
        "record_id", "warc_date", "version", "headers", "payload_digest"
    )
    timeline_df = with_running_aggregates(
        materialize(normalized_df.drop("payload")),
        ["canonical_url"],
        ["warc_date", "is_response", "record_id", "version"],
        original=running_last(
            F.when(F.col("is_response") & F.isnotnull("canonical_url"), response)
        ),
        number=total(F.lit(1)),
    )
    join_keys = {
        "original_version": F.col("original.version"),
        "original_date": F.col("original.warc_date"),
        "block": F.floor(F.col("number") / revisits_per_task),
    }
    metadata_columns = [
        *("record_id", "target_uri", "canonical_url", "warc_date", "outcome"),
        *("original_id", "original_date"),
    ]
    is_resolved = F.col("outcome") == "resolved"
    # Materialize only what the output needs: one merged header list, for resolved revisits only.
    revisits_df = materialize(
        timeline_df.filter(~F.col("is_response"))
        .withColumns(
            {
                "outcome": _validation_outcome(),
                "original_id": F.col("original.record_id"),
                **join_keys,
            }
        )
        .select(
            *metadata_columns,
            *("original_version", "block", "original.payload_digest"),
            F.when(
                is_resolved, _merged(F.col("original.headers"), F.col("headers"))
            ).alias("headers"),
        )
    )

    payload_keys_df = broadcast_if_small(
        revisits_df.filter(is_resolved).select(*join_keys).distinct()
    )
    payloads_df = (
        normalized_df.filter("is_response")
        .join(
            payload_keys_df,
            F.expr("version = original_version AND warc_date = original_date"),
        )
        .groupBy(*join_keys)
        .agg(F.max("payload").alias("payload"))
    )
    resolved_df = (
        revisits_df.filter(is_resolved)
        .join(payloads_df, list(join_keys))
        .select(
            *metadata_columns,
            F.lit(200).alias("http_status"),
            "headers",
            "payload_digest",
            "payload",
        )
    )
    return resolved_df.unionByName(
        revisits_df.filter(~is_resolved).select(*metadata_columns),
        allowMissingColumns=True,
    )


def canonical_url(uri: Column) -> Column:
    """Return the canonical form of `uri`, or null if it is not an absolute URL.

    The scheme and host are lowercased and percent escapes are uppercased. Credentials, default
    ports, the host's trailing dot and the fragment are removed. An empty path becomes `/`, and
    query parameters are sorted.
    """

    def normalize_escapes(text: Column) -> Column:
        def uppercase_hex(segment: Column, i: Column) -> Column:
            return F.when(i == 0, segment).otherwise(
                F.concat(
                    F.upper(F.left(segment, F.lit(2))), F.substr(segment, F.lit(3))
                )
            )

        return F.array_join(
            F.transform(F.split(text, "%(?=[0-9A-Fa-f]{2})"), uppercase_hex), "%"
        )

    def normalize_components(url: Column) -> Column:
        scheme, authority, path, query = (
            F.regexp_extract(url, _URL_PATTERN, n) for n in range(1, 5)
        )
        origin = ascii_lower(F.concat(scheme, F.lit("://"), authority))
        origin = F.regexp_replace(
            origin, "^(?:(http:.*):80|(https:.*):443|(.*):)$", "$1$2$3"
        )
        origin = F.regexp_replace(origin, r"\.(:[0-9]+)?$", "$1")
        parameters = F.array_join(
            F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
        )
        base_url = F.concat(origin, F.coalesce(F.nullif(path, F.lit("")), F.lit("/")))
        return F.when(
            scheme != "", F.concat_ws("?", base_url, F.nullif(parameters, F.lit("")))
        )

    return let(normalize_escapes(F.rtrim(uri, F.lit(" \t\r\n>"))), normalize_components)


def _validation_outcome() -> Column:
    """Validate a revisit against its original. ETags take precedence over Last-Modified."""
    original_headers = F.col("original.headers")
    revisit_headers = F.col("headers")
    original_etag = _get_header(original_headers, "etag")
    revisit_etag = _get_header(revisit_headers, "etag")
    # A weak revisit ETag matches the same tag, weak or strong. A strong one must match exactly.
    same_etag = (original_etag == revisit_etag) | (
        F.concat(F.lit("W/"), original_etag) == revisit_etag
    )
    same_date = _get_header(original_headers, "last-modified") == _get_header(
        revisit_headers, "last-modified"
    )
    same_digest = F.col("original.payload_digest") == F.col("payload_digest")
    is_match = F.coalesce(same_etag, same_date, same_digest) & F.coalesce(
        same_digest, F.lit(True)
    )
    dates = (
        _get_header(headers, "last-modified")
        for headers in (original_headers, revisit_headers)
    )
    has_validators = F.coalesce(original_etag, revisit_etag, *dates).isNotNull()
    return (
        F.when(F.col("original").isNull(), "no_original")
        .when(~is_match, "mismatch")
        .when(is_match | ~has_validators, "resolved")
        .otherwise("unverified")
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.trim(
        F.get(F.filter(headers, lambda field: _header_name(field) == name), 0)["value"]
    )


def _header_name(field: Column) -> Column:
    return F.lower(field["name"])


def _merged(original_headers: Column, revisit_headers: Column) -> Column:
    """Append the revisit's permitted headers, dropping original headers with the same names."""
    connection_options = F.filter(
        revisit_headers, lambda field: _header_name(field) == "connection"
    )["value"]
    hop_by_hop_names = F.split(
        F.lower(F.array_join(connection_options, ",")), r"[\s,]+"
    )
    protected_names = F.concat(F.lit(_FIXED_HEADERS), hop_by_hop_names)

    def drop_headers(fields: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                fields, lambda field: ~F.array_contains(excluded, _header_name(field))
            ),
        )

    return let(
        drop_headers(revisit_headers, protected_names),
        lambda updates: F.concat(
            drop_headers(original_headers, F.transform(updates, _header_name)), updates
        ),
    )
