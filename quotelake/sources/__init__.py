"""Readers: raw snapshot files, value-only refined trees and the catalog's partitions."""
