"""Access to a directory of Parquet input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtledger.sources import schemas


class _InputTable:
    """Descriptor that reads the Parquet table named after its :class:`Dataset` attribute."""

    def __init__(self, schema: str):
        self._schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(
        self, dataset: "Dataset | None", owner: type
    ) -> "DataFrame | _InputTable":
        if dataset is None:
            return self
        path = f"{dataset.folder}/{self._name}.parquet"
        return dataset.spark.read.schema(self._schema).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """Input tables in ``folder``, each a Parquet file or directory named ``NAME.parquet``.

    All tables except ``teams`` and ``checkpoint_files`` may contain exact duplicate rows.
    """

    spark: SparkSession
    folder: str

    payloads = _InputTable(schemas.PAYLOADS)
    checkpoint_files = _InputTable(schemas.CHECKPOINT_FILES)
    teams = _InputTable(schemas.TEAMS)
    players = _InputTable(schemas.PLAYERS)
    player_bios = _InputTable(schemas.PLAYER_BIOS)
    player_tracking = _InputTable(schemas.PLAYER_TRACKING)
    lineups = _InputTable(schemas.LINEUPS)
    team_games = _InputTable(schemas.TEAM_GAMES)
    playoff_games = _InputTable(schemas.PLAYOFF_GAMES)
    box_scores = _InputTable(schemas.BOX_SCORES)
    play_by_play = _InputTable(schemas.PLAY_BY_PLAY)
    run_logs = _InputTable(schemas.RUN_LOGS)
    metric_events = _InputTable(schemas.METRIC_EVENTS)
    metric_samples = _InputTable(schemas.METRIC_SAMPLES)
