SELECT Month, Region, Department, Profit FROM fact
