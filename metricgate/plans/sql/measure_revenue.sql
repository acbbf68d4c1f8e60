SELECT Month, Region, Department, Revenue FROM fact
