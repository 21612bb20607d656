"""Spatial operators that explode features into rows of parts, rings or edges and process them with joins."""
