"""Settings shared by all jobs in a deployment."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from string import Template

from tailback.ingest.polling import HttpService
from tailback.models.delay import BoostingParams
from tailback.sources.topics import Topic, resolve_topic
from tailback.streaming.sinks import Sink


@dataclass
class Settings:
    """Job input and output settings. Empty locations default to a subdirectory of `home`.

    A topic is `kafka://host:port/name` or a directory. `outputs` overrides the output per stream,
    `kafka` holds Kafka connector options, and `spark` holds session settings.
    """

    home: str
    points: str = ""
    responses: str = ""
    flow_topic: str = ""
    geometry_topic: str = ""
    features: str = ""
    backfilled: str = ""
    archive: str = ""
    graph: str = ""
    model: str = ""
    quarantine: str = ""
    checkpoints: str = ""
    service_url: str | None = field(default=None, repr=False)
    trigger: str | None = None
    state_partitions: int | None = None
    alert_wait_minutes: float = 10
    clean_from_earliest: bool = False
    boosting: BoostingParams = BoostingParams()
    outputs: Mapping[str, str] = field(default_factory=dict)
    kafka: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.home:
            raise ValueError("The setting 'home' must name a folder.")
        for setting in fields(self):
            if setting.default == "" and not getattr(self, setting.name):
                setattr(self, setting.name, self._under_home(setting.name))

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match the field names."""
        values = {"home": ""} | tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = sorted(values.keys() - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}.")
        boosting = BoostingParams(**values.pop("boosting", {}))
        return cls(**values, boosting=boosting)

    def service(self) -> HttpService:
        """Return the road-flow client, expanding `$NAME` environment variables in its URL."""
        return HttpService(Template(self.service_url or "").substitute(os.environ))

    def flow(self) -> Topic:
        """Return the topic for speed and travel-time messages."""
        return resolve_topic(self.flow_topic, self.kafka)

    def geometry(self) -> Topic:
        """Return the topic whose messages also include coordinates."""
        return resolve_topic(self.geometry_topic, self.kafka)

    def sink(self, stream_name: str, path: str | None = None) -> Sink:
        """Return a stream's sink, with a dedicated checkpoint so it resumes after a restart."""
        path = (
            self.outputs.get(stream_name)
            or path
            or self._under_home(f"outputs/{stream_name}")
        )
        checkpoint = f"{self.checkpoints}/{stream_name}"
        return Sink(
            path, checkpoint, self.trigger, state_partitions=self.state_partitions
        )

    def quarantine_sink(self, stream_name: str) -> Sink:
        """Return the sink for a stream of rejected rows."""
        return self.sink(stream_name, f"{self.quarantine}/{stream_name}")

    def _under_home(self, name: str) -> str:
        return f"{self.home.rstrip('/')}/{name}"
