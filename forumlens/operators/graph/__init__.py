"""User mention graph analysis: structure, influence ranking and community detection."""
