"""End-to-end jobs built from the library's components.

Each job is a function that takes a Spark session and a directory of input tables and returns a DataFrame; all other
parameters are keyword arguments with defaults. Jobs that write output take ``output_dir``. Rerunning with the same
directory resumes or overwrites the output; if it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""
