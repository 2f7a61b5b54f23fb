"""Jobs for processing weekly music charts."""
