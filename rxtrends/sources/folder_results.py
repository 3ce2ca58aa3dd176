"""Results partitioned by input folder, so that one input never overwrites another's output."""

from functools import cached_property, partial
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame

from rxtrends.arguments import InvalidArgument
from rxtrends.session import checkpoint, run_concurrently
from rxtrends.sources import folders
from rxtrends.sources.delimited import BY_FOLDER, create_overwrite_writer
from rxtrends.sources.lines import ParsedLines

_FOLDER_PARTITION_PREFIX = "folder="


class FolderResults:
    """Manage a job's results, each with one ``folder=<name>`` partition per input folder."""

    def __init__(self, lines_df: DataFrame, output_dir: str | None):
        self._lines = lines_df
        self.output = folders.prepare_output_dir(lines_df.sparkSession, output_dir)

    def renewed(self, result_name: str) -> str:
        """Truncate a result's partitions for the current input folders and return its path.

        Dynamic partition overwrite alone would leave stale data wherever a folder or an axis no
        longer produces rows.
        """
        spark = self._lines.sparkSession
        path = f"{self.output}/{result_name}"
        existing_names = folders.list_directory(spark, path)
        if existing_names and self._reads_from(path):
            raise InvalidArgument(
                f"{path} cannot be both the input and the result of a job"
            )
        for name in existing_names:
            if (
                name.startswith(_FOLDER_PARTITION_PREFIX)
                and unquote(name.removeprefix(_FOLDER_PARTITION_PREFIX)) in self._inputs
            ):
                empty_df = self._lines.select(*BY_FOLDER, "line").limit(0)
                create_overwrite_writer(empty_df, ["line"]).text(f"{path}/{name}")
        return path

    def set_aside(self, parsed: ParsedLines, result_name: str) -> DataFrame:
        """Write the rejected lines to ``rejected/<result_name>`` and return the accepted lines."""
        create_overwrite_writer(parsed.rejected, BY_FOLDER).parquet(
            self.renewed(f"rejected/{result_name}")
        )
        return parsed.accepted

    def compute(
        self, df: DataFrame, parsed: ParsedLines, result_name: str
    ) -> DataFrame:
        """Checkpoint ``df``, derived from the accepted lines, while writing the rejected lines."""
        actions = partial(checkpoint, df), partial(self.set_aside, parsed, result_name)
        return run_concurrently(df.sparkSession, *actions)[0]

    def _reads_from(self, path: str) -> bool:
        dir_uri = urlsplit(folders.to_uri(self._lines.sparkSession, path))
        file_uris = map(urlsplit, self._lines.inputFiles())
        return any(
            uri[:2] == dir_uri[:2] and uri.path.startswith(f"{dir_uri.path}/")
            for uri in file_uris
        )

    @cached_property
    def _inputs(self) -> list[str]:
        return collect_folder_names(self._lines)


def collect_folder_names(lines_df: DataFrame) -> list[str]:
    return sorted(
        row.folder for row in lines_df.select(*BY_FOLDER).distinct().collect()
    )


def get_named_result_path(output_root: str, result_name: str, folder_name: str) -> str:
    """Return a result's partition path. The folder name is escaped to prevent path traversal."""
    return f"{output_root}/{result_name}/{_FOLDER_PARTITION_PREFIX}{quote(folder_name, safe=' ')}"
