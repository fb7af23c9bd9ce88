"""Helpers for listing, counting and linking to the evidence files attached to answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName, arrays, as_column

LINK_SEPARATOR = " , "


def get_entry_files(entry: Column) -> Column:
    """Return an entry's files, or its matrix instances' files if its own array is null."""
    return F.coalesce(
        entry["file_name"], arrays.flatten_null_safe(entry["instance_file_name"])
    )


def direct_total(answers: ColumnOrName) -> Column:
    """Count the files attached directly to the entries."""
    return arrays.total(answers, lambda entry: F.array_size(entry["file_name"]))


def count_nested_files(answers: ColumnOrName) -> Column:
    """Count the entries' files, falling back to matrix instances where the file array is null."""
    return arrays.total(answers, lambda entry: F.array_size(get_entry_files(entry)))


def legacy_total(answers: ColumnOrName) -> Column:
    """Reproduce the count in legacy records, which resets at each entry with a null file array."""
    zero = F.lit(0).cast("long")
    file_count = F.aggregate(
        answers,
        zero,
        lambda acc, entry: F.coalesce(acc + F.array_size(entry["file_name"]), zero),
    )
    return F.coalesce(file_count, zero)


def get_attachment_paths(answers: ColumnOrName) -> Column:
    """Return the file paths of all entries and matrix members, including duplicates."""

    def get_direct_paths(answer: Column) -> Column:
        return answer["file_name"]["source_path"]

    def get_all_paths(entry: Column) -> Column:
        member_paths = arrays.flat_map(
            arrays.flatten_null_safe(entry["instances"]), get_direct_paths
        )
        return arrays.flatten_null_safe(F.array(get_direct_paths(entry), member_paths))

    return arrays.flat_map(answers, get_all_paths)


def get_task_attachment_paths(tasks: ColumnOrName) -> Column:
    """Return the attachment paths of a project's tasks, including duplicates."""
    return arrays.flat_map(tasks, lambda task: task["attachments"]["source_path"])


def build_url(base_url: str, path: ColumnOrName) -> Column:
    return F.concat(F.lit(base_url), path)


def links(base_url: str, attachments: ColumnOrName) -> Column:
    """Join the attachments' download URLs into one string, skipping null paths."""
    paths = as_column(attachments)["source_path"]
    joined_urls = build_url(base_url, F.array_join(paths, LINK_SEPARATOR + base_url))
    return F.when(F.array_max(paths).isNotNull(), joined_urls).otherwise("")


def get_extension(path: ColumnOrName) -> Column:
    """Return the lowercase file extension, or '' if the file name has no dot."""
    name = F.substring_index(path, "/", -1)
    return F.when(
        name.contains("."), F.lower(F.substring_index(name, ".", -1))
    ).otherwise("")
