"""Export images as PNG files."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, Row

from slideloom.operators.images import encode_png_pages
from slideloom.sources.listing import normalise_path, reach
from slideloom.sources.versions import path_exists


def write_png_files(tiles: DataFrame, output_dir: str) -> None:
    """Write each page of each image to a new directory as `<slide id>_<x>_<y>.png`. Writes run on the executors."""
    if path_exists(tiles.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    output_uri = normalise_path(tiles.sparkSession, output_dir)

    def write_partition(pages: Iterator[Row]) -> None:
        file_system, root = reach(output_uri)
        file_system.create_dir(root)
        for page in pages:
            file_name = (
                f"{quote(page.slide_id, safe='')}_{page.page_x}_{page.page_y}.png"
            )
            with file_system.open_output_stream(f"{root}/{file_name}") as stream:
                stream.write(page.png)

    encode_png_pages(tiles).foreachPartition(write_partition)
