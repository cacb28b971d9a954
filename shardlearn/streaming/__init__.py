"""Structured Streaming jobs that update tables incrementally as input files arrive.

Each job is called as ``job(spark, data_dir, out_dir, pace)``. By default it processes all available
input, stops and returns its table. Rerunning with the same ``out_dir`` processes only new input.
Input can be arbitrarily late, so no job sets a watermark or drops late rows.
"""
