"""Operators for preparing training text at scale: deduplication, decontamination,
privacy and secret scans, licences, language, quality and tokenisation."""
