"""Streaming jobs that incrementally update a table as files arrive in the folders under ``data_dir``.

Each job writes its table and checkpoint to ``output_dir`` and returns the table. By default it processes the
available files and stops; rerunning with the same ``output_dir`` resumes from the checkpoint. Set ``every`` to a
trigger interval (such as '1 minute') to keep it running. ``files_per_batch`` limits the micro-batch size.

No job uses a watermark: results can be corrected years later, so late data is never dropped.
"""
