"""Readers for the warehouse's inputs."""
