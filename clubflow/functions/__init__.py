"""Typing rules, zone handling and other Column helpers."""
