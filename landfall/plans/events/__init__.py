"""Jobs for community events and the ticket catalog."""
