"""Tests for the reelcare library."""
