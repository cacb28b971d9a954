"""Reinforcement learning jobs for pole-balancing agents, from step logs to trained Q-networks."""
