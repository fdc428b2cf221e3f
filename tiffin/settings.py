"""Streaming service configuration from environment variables. See the README for the full list."""

from collections.abc import Mapping

from tiffin.sources.messages import (
    ArchiveSource,
    BrokerSource,
    MessageSource,
    StartPosition,
    sasl_options,
)
from tiffin.streaming.runtime import StreamConfig


def load_stream_setup(env: Mapping[str, str]) -> StreamConfig:
    """Load the source, output root, checkpoint root and trigger from environment variables."""
    return StreamConfig(
        source=_build_source(env),
        output_root=_root(env, "OUTPUT_PATH", "events"),
        checkpoint_root=_root(env, "CHECKPOINT_PATH", "checkpoints"),
        trigger=env.get("TRIGGER_INTERVAL", StreamConfig.trigger),
    )


def _build_source(env: Mapping[str, str]) -> MessageSource:
    start = StartPosition(env.get("STARTING_OFFSETS", StartPosition.LATEST))
    if archive_path := env.get("MESSAGE_LOG_PATH"):
        return ArchiveSource(archive_path, start)
    options = {}
    if username := env.get("KAFKA_USERNAME"):
        if "KAFKA_PASSWORD" not in env:
            raise ValueError("KAFKA_USERNAME is set, so KAFKA_PASSWORD must be too")
        mechanism = env.get("KAFKA_SASL_MECHANISM", "PLAIN")
        options |= sasl_options(username, env["KAFKA_PASSWORD"], mechanism)
    if max_offsets := env.get("MAX_OFFSETS_PER_TRIGGER"):
        options["maxOffsetsPerTrigger"] = max_offsets
    port = env.get("KAFKA_PORT", "9092")
    hosts = env.get("KAFKA_ADDRESS", "localhost").split(",")
    return BrokerSource(
        ",".join(f"{host.strip()}:{port}" for host in hosts), start, options
    )


def _root(env: Mapping[str, str], env_var: str, s3_prefix: str) -> str:
    if path := env.get(env_var):
        return path.rstrip("/")
    if bucket := env.get("S3_BUCKET"):
        return f"s3a://{bucket}/{s3_prefix}"
    raise ValueError(f"set {env_var} or S3_BUCKET")
