"""Tests for the haulbook library. All names, tickets and malformed payloads are synthetic."""
