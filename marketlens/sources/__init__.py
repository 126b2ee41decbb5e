"""Readers: declared table schemas, landed API payloads and lake folders."""
