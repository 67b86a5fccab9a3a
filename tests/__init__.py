"""Tests for the storetide library."""
