"""Jobs that process files in the lake.

Each takes a file listing as produced by `sources.files`: one row per entry with `file_path`, `is_dir`, `size_bytes`,
`modified_at` and the text content in `body`. A single job therefore covers all sites, days and entities.
"""
