"""archivescan: Spark jobs that turn landing zones of archives into tables.

Entry points:

* :mod:`archivescan.sources.files` — file listings and their selection
  (root, glob, recursion), from ``binaryFile`` trees or listing tables.
* :mod:`archivescan.operators.dicom_scan` — DICOM metadata from ZIP archives
  and loose files, with dense row ids and a quarantine of bad input.
* :mod:`archivescan.operators.text_lines` — lines, statistics and rejections
  of zipped text exports.
* :mod:`archivescan.operators.transactions` — validation, deduplication and
  reports of card transactions, and a reproducible generator.
* :mod:`archivescan.plans` — ready-made jobs of ``(spark, tables_folder)``.
* :mod:`archivescan.streaming` — the same ingests as restartable streams.
* :mod:`archivescan.sources.formats` — the ``zipdcm``, ``Zip`` and ``fake``
  data sources.
"""
