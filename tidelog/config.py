"""Configuration shared by both streaming jobs."""

import tomllib
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from typing import Any

from tidelog.operators.codec import OnMalformed
from tidelog.topics import DISPLAY_ORDERS, INPUT_TOPICS, LOGIN_COUNTS


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or invalid."""


@dataclass(frozen=True)
class AppConfig:
    """Settings for the streaming application.

    `inputs` and `outputs` map each topic name to a directory or `kafka://host:port`.
    `kafka_options` are passed through to the Kafka connector. With `coalesce_counts`, only each
    user's latest count per commit interval is published. With `in_processing_order`, orders are
    joined to the customer records consumed so far, regardless of their timestamps.

    `rates` caps the micro-batch size per input topic, in records for Kafka or loads for a
    directory. For a directory backlog, the rates alone determine which customer loads are visible
    to each order load. Within such a step, logins (or orders, with `in_processing_order`) are
    processed in batches of at most `batch_bytes`. With `output_shards`, Kafka output records are
    partitioned by key into that many shards.

    To migrate from a stopped deployment, set `customer_snapshot` and `read_positions` to Parquet
    tables, and `earlier_count_log` to the table or broker that holds its count log.
    """

    application_id: str
    inputs: Mapping[str, str]
    outputs: Mapping[str, str]
    state_dir: str
    commit_interval_ms: int
    on_malformed: str
    coalesce_counts: bool = False
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    in_processing_order: bool = False
    rates: Mapping[str, int] = field(default_factory=dict)
    batch_bytes: int = 16 * 2**30
    output_shards: int | None = None
    customer_snapshot: str | None = None
    earlier_count_log: str | None = None
    read_positions: str | None = None

    def __post_init__(self) -> None:
        missing = [
            name for name in ("application_id", "state_dir") if not getattr(self, name)
        ]
        missing += [
            f"inputs.{t.name}" for t in INPUT_TOPICS if not self.inputs.get(t.name)
        ]
        output_topics = (DISPLAY_ORDERS, LOGIN_COUNTS)
        missing += [
            f"outputs.{t.name}" for t in output_topics if not self.outputs.get(t.name)
        ]
        _raise_if_invalid("missing", missing)
        if not isinstance(self.commit_interval_ms, int) or self.commit_interval_ms < 0:
            raise ConfigError("commit_interval_ms must be a whole number, 0 or more")
        if self.on_malformed not in list(OnMalformed):
            raise ConfigError(f"on_malformed must be {' or '.join(OnMalformed)}")
        _raise_if_invalid(
            "unknown",
            [f"rates.{topic}" for topic in self.rates if topic not in self.inputs],
        )
        limits = {f"rates.{topic}": rate for topic, rate in self.rates.items()}
        limits |= {"batch_bytes": self.batch_bytes, "output_shards": self.output_shards}
        for name, limit in limits.items():
            if limit is not None and (not isinstance(limit, int) or limit < 1):
                raise ConfigError(f"{name} must be a whole number, 1 or more")

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "AppConfig":
        known_fields = {setting.name: setting for setting in fields(cls)}
        _raise_if_invalid(
            "unknown", [name for name in settings if name not in known_fields]
        )
        required = [
            n
            for n, f in known_fields.items()
            if f.default is f.default_factory is MISSING
        ]
        _raise_if_invalid(
            "missing", [name for name in required if settings.get(name) is None]
        )
        return cls(**settings)

    @classmethod
    def from_toml(cls, path: str) -> "AppConfig":
        with open(path, "rb") as file:
            try:
                return cls.from_mapping(tomllib.load(file))
            except tomllib.TOMLDecodeError as error:
                raise ConfigError(f"not valid TOML: {error}") from error


def _raise_if_invalid(reason: str, names: list[str]) -> None:
    if names:
        raise ConfigError(f"{reason} settings: {', '.join(names)}")
