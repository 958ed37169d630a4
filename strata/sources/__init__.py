"""Readers and writers: raw drops, the CSV raw zone and the layered lake."""
