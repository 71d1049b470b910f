"""JSON configuration for the crash report job."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from wreckon.plans.report.layout import SHEETS, validate_analyses
from wreckon.schemas import FEED_SCHEMAS
from wreckon.sources.paths import glob_paths, qualify_path, require_path

INPUT_SECTION = "INPUT_FILE_PATH"
OUTPUT_SECTION = "OUTPUT_FILE_PATH"
QUARANTINE_KEY = "QUARANTINE_PATH"
INPUT_KEYS = {table: f"{table.upper()}_DATA_PATH" for table in FEED_SCHEMAS}
OUTPUT_KEYS = {number: f"ANALYSIS_{number}" for number in SHEETS}


@dataclass(frozen=True)
class ReportConfig:
    """Input paths by table name and output paths by analysis number.

    See `write_csv` for the meaning of `files_per_output`. Invalid input records are written under
    `quarantine`; if it is not set, they fail the job.
    """

    inputs: Mapping[str, str]
    outputs: Mapping[int, str]
    files_per_output: int | None = 1
    quarantine: str | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, only: Collection[int] = SHEETS
    ) -> "ReportConfig":
        """Load a JSON config file that is local, distributed via `--files`, or in shared storage."""
        if Path(require_path(path, "the configuration")).is_file():
            content = Path(path).read_bytes()
        elif (spark_files_path := Path(SparkFiles.get(path))).is_file():
            content = spark_files_path.read_bytes()
        elif glob_paths(spark, path):
            content = spark.read.format("binaryFile").load(path).first()["content"]
        else:
            raise FileNotFoundError(f"there is no configuration at {path}")
        return cls.from_dict(json.loads(content), only)

    @classmethod
    def from_dict(
        cls, settings: Mapping, only: Collection[int] = SHEETS
    ) -> "ReportConfig":
        """Validate parsed JSON and build a config with outputs for the analyses in `only`."""
        output_keys = {
            number: OUTPUT_KEYS[number] for number in validate_analyses(only)
        }
        config = cls(
            inputs=_parse_paths(settings, INPUT_SECTION, INPUT_KEYS),
            outputs=_parse_paths(settings, OUTPUT_SECTION, output_keys),
            files_per_output=settings.get("FILES_PER_OUTPUT", cls.files_per_output),
            quarantine=settings.get(QUARANTINE_KEY),
        )
        num_files = config.files_per_output
        if num_files is not None and (not isinstance(num_files, int) or num_files < 1):
            raise ValueError(
                "FILES_PER_OUTPUT must be null or a whole number of at least 1"
            )
        if config.quarantine is not None:
            require_path(config.quarantine, QUARANTINE_KEY)
        return config

    def check_paths(
        self, spark: SparkSession, extra_outputs: Mapping[str, str]
    ) -> None:
        """Raise if an input is missing or an output path overlaps an input or another output."""
        outputs = {OUTPUT_KEYS[number]: path for number, path in self.outputs.items()}
        used_paths = {}
        for table, path in self.inputs.items():
            matched_paths = glob_paths(spark, path)
            if not matched_paths:
                raise FileNotFoundError(f"{INPUT_KEYS[table]}: nothing found at {path}")
            used_paths.update(dict.fromkeys(matched_paths, INPUT_KEYS[table]))
        for name, path in {**outputs, **extra_outputs}.items():
            output_path = qualify_path(spark, path)
            for used_path, key in used_paths.items():
                if _is_within(output_path, used_path) or _is_within(
                    used_path, output_path
                ):
                    raise ValueError(f"{name} ({path}) overlaps {key}")
            used_paths[output_path] = name


def _parse_paths(settings: Mapping, section: str, keys: Mapping) -> dict:
    entries = settings.get(section, {}) if isinstance(settings, Mapping) else None
    if not isinstance(entries, Mapping):
        raise ValueError(f"the configuration must map {section} to an object of paths")
    return {
        name: require_path(entries.get(key), f"{section}.{key}")
        for name, key in keys.items()
    }


def _is_within(path: str, parent_dir: str) -> bool:
    return f"{path}/".startswith(f"{parent_dir.rstrip('/')}/")
