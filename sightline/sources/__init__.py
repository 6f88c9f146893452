"""I/O for input tables, stored results, shards, directory trees and scratch storage."""
